-- uses: silver_transactions
SELECT hour(ts)::INT AS hour_of_day, count(*) AS transaction_count, avg(amount_paid) AS avg_amount,
       count(*) FILTER (is_laundering = 1) AS laundering_count,
       round(1e6 * laundering_count / count(*)) / 1e4 AS laundering_rate_pct,
       if(hour_of_day BETWEEN 9 AND 16, 'business hours', 'OFF-HOURS') AS hour_label
FROM silver_transactions
GROUP BY 1

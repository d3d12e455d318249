-- uses: balance_silver
SELECT day_of_simulation, count(*) AS transaction_count, avg(amount) AS avg_amount,
       count(*) FILTER (is_fraud = 1) AS fraud_count,
       count(*) FILTER (is_balance_discrepancy) AS discrepancy_count,
       round(1e6 * fraud_count / count(*)) / 1e4 AS fraud_rate_pct,
       round(1e6 * discrepancy_count / count(*)) / 1e4 AS discrepancy_rate_pct
FROM balance_silver
GROUP BY 1

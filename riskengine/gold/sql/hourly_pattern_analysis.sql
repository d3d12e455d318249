-- uses: silver_transactions
SELECT hour(ts)::INT AS hour_of_day, payment_format, count(*) AS transaction_count,
       avg(amount_paid) AS avg_amount, count(*) FILTER (is_laundering = 1) AS fraud_count
FROM silver_transactions
GROUP BY ALL

-- uses: silver_transactions
SELECT payment_format, count(*) AS total_transactions, count(*) FILTER (is_laundering = 1) AS fraud_count,
       round(1e6 * fraud_count / count(*)) / 1e4 AS fraud_rate_pct
FROM silver_transactions
GROUP BY 1

-- uses: silver_transactions
SELECT ts::DATE AS transaction_date, count(*) AS total_transactions, sum(amount_paid) AS total_volume_usd,
       count(*) FILTER (is_laundering = 1) AS laundering_count,
       round(1e6 * laundering_count / count(*)) / 1e4 AS laundering_rate_pct,
       count(DISTINCT account) AS unique_senders,
       count(*) FILTER (is_cross_currency) AS cross_currency_count,
       count(*) FILTER (is_high_value_wire) AS high_value_wire_count,
       count(*) FILTER (payment_format = 'Wire') AS wire_transfer_count
FROM silver_transactions
GROUP BY 1

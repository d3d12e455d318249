-- uses: silver_transactions, silver_accounts
SELECT entity_type_encoded, entity_name, count(account) AS transaction_count,
       sum(amount_paid) AS total_volume_usd, count(*) FILTER (is_laundering = 1) AS laundering_count,
       round(1e6 * laundering_count / count(*)) / 1e4 AS laundering_rate_pct,
       count(DISTINCT from_bank) AS banks_involved
FROM silver_transactions
LEFT JOIN silver_accounts ON account = account_number
GROUP BY 1, 2

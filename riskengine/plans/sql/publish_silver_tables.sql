-- uses: silver_transactions, silver_accounts, silver_stocks
SELECT 'silver_transactions' AS table_name, count(*) AS row_count,
       count(DISTINCT (ts, from_bank, account, amount_paid)) AS distinct_keys,
       count(*) FILTER (is_laundering = 1) AS laundering_count, round(avg(amount_paid), 2) AS avg_amount
FROM silver_transactions
UNION ALL
SELECT 'silver_accounts', count(*), count(DISTINCT [account_number]), NULL, NULL FROM silver_accounts
UNION ALL
SELECT 'silver_stocks', count(*), count(DISTINCT (ticker, trade_date)), NULL, NULL FROM silver_stocks

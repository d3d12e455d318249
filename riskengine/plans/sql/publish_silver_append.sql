-- uses: silver_transactions, silver_accounts, silver_stocks
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    SELECT 'silver_transactions' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM silver_transactions
    UNION ALL BY NAME
    SELECT 'silver_accounts' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM silver_accounts
    UNION ALL BY NAME
    SELECT 'silver_stocks' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM silver_stocks
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))

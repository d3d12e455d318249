-- uses: gated_transactions
SELECT table_name, ingestion_timestamp::DATE AS delivery_date, check_name, count(*) AS checked_rows,
       count(*) FILTER (fails) AS failing_rows, failing_rows = 0 AS passed
FROM (
    SELECT 'raw_transactions' AS table_name, ingestion_timestamp,
           unnest(['bad_amount', 'bad_timestamp', 'bad_label']) AS check_name,
           unnest([bad_amount, bad_timestamp, bad_label]) AS fails
    FROM gated_transactions
    UNION ALL
    SELECT 'raw_accounts', ingestion_timestamp, unnest(['null_account', 'null_bank_name']),
           unnest([account_number IS NULL, bank_name IS NULL])
    FROM raw_accounts
    UNION ALL
    SELECT 'raw_stock_prices', ingestion_timestamp, unnest(['null_close', 'non_positive_close']),
           unnest([isfinite(close_price) IS NOT true, isfinite(close_price) AND close_price <= 0])
    FROM raw_stock_prices
)
GROUP BY 1, 2, 3

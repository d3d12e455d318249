SELECT *, epoch(max(last_ingested_at) OVER () - last_ingested_at) / 3600 AS age_hours,
       coalesce(age_hours > 24, true) AS is_stale
FROM (
    SELECT 'raw_transactions' AS table_name, max(ingestion_timestamp) AS last_ingested_at,
           count(*) AS last_delivery_rows
    FROM (FROM raw_transactions QUALIFY rank() OVER (ORDER BY ingestion_timestamp DESC) = 1)
    UNION ALL
    SELECT 'raw_accounts', max(ingestion_timestamp), count(*)
    FROM (FROM raw_accounts QUALIFY rank() OVER (ORDER BY ingestion_timestamp DESC) = 1)
    UNION ALL
    SELECT 'raw_stock_prices', max(ingestion_timestamp), count(*)
    FROM (FROM raw_stock_prices QUALIFY rank() OVER (ORDER BY ingestion_timestamp DESC) = 1)
)

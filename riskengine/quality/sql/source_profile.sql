SELECT table_name, column_name, value_kind, count(*) AS row_count,
       count(*) FILTER (text IS NULL) AS null_count,
       min(number) FILTER (isfinite(number)) AS min_number,
       max(number) FILTER (isfinite(number)) AS max_number,
       min(text) FILTER (value_kind <> 'number') AS min_text,
       max(text) FILTER (value_kind <> 'number') AS max_text
FROM (
    SELECT table_name, column_name,
           CASE WHEN column_name = 'ingestion_timestamp' THEN 'time'
                WHEN column_name IN (
                    'from_bank', 'to_bank', 'amount_received', 'amount_paid', 'is_laundering', 'bank_id'
                ) THEN 'number'
                ELSE 'text' END AS value_kind,
           if(value_kind = 'time', cell[:19], cell) AS text,
           if(value_kind = 'number', try_cast(cell AS DOUBLE), NULL) AS number
    FROM (
        SELECT 'raw_transactions' AS table_name, *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_transactions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'raw_accounts', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_accounts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    )
)
GROUP BY ALL

-- uses: publish_silver_tables, quality_scan_transactions, quality_scan_stocks, gold_refresh
-- uses: gold_schema_tests
SELECT run_no, stage,
       CASE WHEN stage IN ('bronze', 'silver') AND run_no = 2 THEN 'SKIPPED'
            WHEN stage IN ('quality', 'tests', 'report') AND figure > 0 THEN 'WARN'
            ELSE 'OK' END AS status,
       figure::BIGINT AS figure
FROM (
    SELECT unnest([1, 2]) AS run_no, *, silver AS publish, quality + tests AS report
    FROM (
        SELECT (SELECT count(*) FROM raw_transactions) + (SELECT count(*) FROM raw_accounts)
                   + (SELECT count(*) FROM raw_stock_prices) AS bronze,
               (SELECT sum(row_count) FROM publish_silver_tables) AS silver,
               (SELECT count(*) FROM quality_scan_transactions WHERE NOT passed)
                   + (SELECT count(*) FROM quality_scan_stocks WHERE NOT passed) AS quality,
               (SELECT sum(row_count) FROM gold_refresh) AS gold,
               (SELECT count(*) FROM gold_schema_tests WHERE NOT passed) AS tests
    )
) UNPIVOT (figure FOR stage IN (COLUMNS(* EXCLUDE run_no)))

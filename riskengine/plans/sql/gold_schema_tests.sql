-- uses: stocks_performance_ranking, daily_transaction_summary, aml_risk_indicators, investigation_queue
-- uses: flagged_account_transactions, transaction_market_context, entity_laundering_profile
-- uses: cross_bank_flow
SELECT table_name, column_name, 'not_null' AS test_name, failures, failures = 0 AS passed
FROM (
    SELECT 'stocks_performance_ranking' AS table_name,
           count(*) - count(COLUMNS(['ticker', 'performance_rank']))
    FROM stocks_performance_ranking
    UNION ALL BY NAME
    SELECT 'daily_transaction_summary' AS table_name,
           count(*) - count(COLUMNS(['transaction_date', 'laundering_count']))
    FROM daily_transaction_summary
    UNION ALL BY NAME
    SELECT 'aml_risk_indicators' AS table_name, count(*) - count(COLUMNS(['account_id']))
    FROM aml_risk_indicators
    UNION ALL BY NAME
    SELECT 'investigation_queue' AS table_name, count(*) - count(COLUMNS(['account_id', 'priority_score']))
    FROM investigation_queue
    UNION ALL BY NAME
    SELECT 'flagged_account_transactions' AS table_name,
           count(*) - count(COLUMNS(['account_id', 'amount', 'payment_format']))
    FROM flagged_account_transactions
    UNION ALL BY NAME
    SELECT 'transaction_market_context' AS table_name,
           count(*) - count(COLUMNS(['transaction_date', 'laundering_intensity_vs_10d_avg']))
    FROM transaction_market_context
    UNION ALL BY NAME
    SELECT 'entity_laundering_profile' AS table_name,
           count(*) - count(COLUMNS(['entity_name', 'laundering_rate_pct']))
    FROM entity_laundering_profile
    UNION ALL BY NAME
    SELECT 'cross_bank_flow' AS table_name, count(*) - count(COLUMNS(['from_bank', 'to_bank']))
    FROM cross_bank_flow
) UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT 'investigation_queue', 'account_id', 'unique', count(account_id), count(account_id) = 0
FROM (SELECT account_id FROM investigation_queue GROUP BY 1 HAVING count(*) > 1)

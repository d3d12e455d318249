-- uses: daily_transaction_summary, hourly_pattern_analysis, fraud_rate_by_type, high_risk_accounts
-- uses: aml_risk_indicators, entity_laundering_profile, flagged_account_transactions
-- uses: investigation_queue, cross_bank_flow, transaction_market_context, daily_stock_summary
-- uses: moving_averages, volatility_metrics, stocks_performance_ranking
SELECT 'daily_transaction_summary' AS table_name, count(*) AS row_count FROM daily_transaction_summary
UNION ALL SELECT 'hourly_pattern_analysis', count(*) FROM hourly_pattern_analysis
UNION ALL SELECT 'fraud_rate_by_type', count(*) FROM fraud_rate_by_type
UNION ALL SELECT 'high_risk_accounts', count(*) FROM high_risk_accounts
UNION ALL SELECT 'aml_risk_indicators', count(*) FROM aml_risk_indicators
UNION ALL SELECT 'entity_laundering_profile', count(*) FROM entity_laundering_profile
UNION ALL SELECT 'flagged_account_transactions', count(*) FROM flagged_account_transactions
UNION ALL SELECT 'investigation_queue', count(*) FROM investigation_queue
UNION ALL SELECT 'cross_bank_flow', count(*) FROM cross_bank_flow
UNION ALL SELECT 'transaction_market_context', count(*) FROM transaction_market_context
UNION ALL SELECT 'daily_stock_summary', count(*) FROM daily_stock_summary
UNION ALL SELECT 'moving_averages', count(*) FROM moving_averages
UNION ALL SELECT 'volatility_metrics', count(*) FROM volatility_metrics
UNION ALL SELECT 'stocks_performance_ranking', count(*) FROM stocks_performance_ranking

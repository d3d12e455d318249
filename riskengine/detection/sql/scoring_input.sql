-- uses: aml_risk_indicators, cross_bank_flow, investigation_queue
SELECT account_id, from_bank, txn_time, amount, to_bank, payment_format, receiving_currency,
       coalesce(is_fraud, 0) AS is_fraud,
       coalesce(is_cross_currency::INT, 0) AS is_cross_currency,
       coalesce(is_high_value_wire::INT, 0) AS is_high_value_wire,
       coalesce(laundering_rate_pct, 0) AS bank_pair_launder_rate,
       coalesce(laundering_count, 0) AS bank_pair_launder_count,
       coalesce(priority_score, 0) AS priority_score, coalesce(indicator_count, 0) AS indicator_count,
       coalesce(entity_name, 'Unknown') AS entity_name, coalesce(bank_name, 'Unknown') AS bank_name
FROM aml_risk_indicators
LEFT JOIN cross_bank_flow USING (from_bank, to_bank)
LEFT JOIN investigation_queue USING (account_id)

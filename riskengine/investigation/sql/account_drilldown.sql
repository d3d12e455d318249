-- uses: flagged_account_transactions, silver_accounts, cross_bank_flow, account_case_file, peer_ranking
SELECT account_id, from_bank, txn_time, amount, to_bank,
       coalesce((SELECT min(bank_name) FROM silver_accounts WHERE bank_id = from_bank),
                'Institution ' || from_bank) AS from_bank_name,
       coalesce((SELECT min(bank_name) FROM silver_accounts WHERE bank_id = to_bank),
                'Institution ' || to_bank) AS to_bank_name,
       payment_format, payment_currency, receiving_currency, is_cross_currency, is_high_value_wire, is_fraud,
       coalesce(laundering_rate_pct, 0) AS corridor_risk_pct,
       hour(txn_time) NOT BETWEEN 9 AND 16 AS is_off_hours,
       priority_score, entity_name, entity_type, entity_volume, entity_rate_pct, entity_banks,
       primary_from_bank, primary_to_bank, corridor_rate_pct
FROM flagged_account_transactions
LEFT JOIN cross_bank_flow USING (from_bank, to_bank)
LEFT JOIN account_case_file USING (account_id)
WHERE account_id = (SELECT arg_min(account_id, peer_rank) FROM peer_ranking)

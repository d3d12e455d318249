-- uses: flagged_account_transactions, silver_accounts, cross_bank_flow
SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY txn_time DESC, amount DESC, from_bank)::INT
           AS recency,
       txn_time, amount, from_bank, to_bank,
       coalesce((SELECT min(bank_name) FROM silver_accounts WHERE bank_id = from_bank),
                'Institution ' || from_bank) AS from_bank_name,
       coalesce((SELECT min(bank_name) FROM silver_accounts WHERE bank_id = to_bank),
                'Institution ' || to_bank) AS to_bank_name,
       payment_format, payment_currency, receiving_currency, is_fraud,
       coalesce(laundering_rate_pct, 0) AS corridor_risk_pct,
       CASE WHEN corridor_risk_pct >= 5 THEN 'HIGH RISK' WHEN corridor_risk_pct >= 2 THEN 'ELEVATED'
            WHEN corridor_risk_pct > 0 THEN 'NORMAL' ELSE 'N/A' END AS corridor_bucket,
       hour(txn_time) NOT BETWEEN 9 AND 16 AS is_off_hours
FROM flagged_account_transactions
LEFT JOIN cross_bank_flow USING (from_bank, to_bank)
QUALIFY recency <= 100

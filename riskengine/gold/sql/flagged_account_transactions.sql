-- uses: silver_transactions
SELECT account AS account_id, from_bank, ts AS txn_time, amount_paid AS amount, to_bank, payment_format,
       payment_currency, receiving_currency, is_cross_currency, is_high_value_wire,
       is_laundering AS is_fraud, risk_flag
FROM silver_transactions
WHERE account IN (SELECT account FROM silver_transactions WHERE risk_flag)

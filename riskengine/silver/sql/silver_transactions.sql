-- uses: transfer_copies
SELECT ts, from_bank, account, to_bank, account_1, amount_received, receiving_currency, amount_paid,
       payment_currency, payment_format, is_laundering, is_cross_currency, is_high_value_wire, risk_flag
FROM transfer_copies
WHERE preference = 1

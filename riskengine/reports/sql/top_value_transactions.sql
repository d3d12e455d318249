-- uses: silver_transactions
SELECT row_number() OVER (ORDER BY amount_paid DESC, ts, from_bank, account)::INT AS value_rank,
       ts, from_bank, account, to_bank, account_1, amount_paid, payment_currency, payment_format,
       is_laundering
FROM silver_transactions
QUALIFY value_rank <= 10

-- Every valid copy of a transfer, flagged and labelled. The lowest preference wins.
-- uses: gated_transactions
SELECT * REPLACE (if(is_examined AND signal_count >= 2, 1, is_laundering) AS is_laundering)
FROM (
    SELECT *, watched_bank::INT + round_amount::INT + very_large::INT + watched_account::INT AS signal_count
    FROM (
        SELECT *, is_laundering AS source_label,
               receiving_currency <> payment_currency AS is_cross_currency,
               payment_format = 'Wire' AND amount_paid > 100000 AS is_high_value_wire,
               coalesce(receiving_currency <> payment_currency
                        OR payment_format IN ('Wire', 'ACH') AND amount_paid > 50000, false) AS risk_flag,
               payment_format = 'Wire' AND amount_paid > 200000
                   AND account IS NOT NULL AND from_bank <> to_bank AS is_examined,
               from_bank IN (SELECT bank_id FROM watched_banks) AS watched_bank,
               amount_paid % 1000 < 1 AS round_amount,
               amount_paid > 1000000 AS very_large,
               account IN (SELECT account_number FROM watched_accounts) AS watched_account,
               row_number() OVER (
                   PARTITION BY ts, from_bank, account, amount_paid
                   ORDER BY ingestion_timestamp DESC, to_bank, account_1, amount_received,
                            receiving_currency, payment_currency, payment_format, is_laundering
               ) AS preference
        FROM gated_transactions
        WHERE is_valid
    )
)

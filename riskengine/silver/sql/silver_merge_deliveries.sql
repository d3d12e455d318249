-- uses: transfer_copies
SELECT ts, from_bank, account, to_bank, account_1, amount_received, receiving_currency, amount_paid,
       payment_currency, payment_format, is_laundering, is_cross_currency, is_high_value_wire, risk_flag,
       CASE WHEN bool_and(is_late) OVER transfer THEN 'inserted'
            WHEN bool_or(is_late) OVER transfer THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM (
    SELECT *, ingestion_timestamp
                  > (SELECT max(ingestion_timestamp) FROM raw_transactions) - INTERVAL 7 DAY AS is_late
    FROM transfer_copies
)
WINDOW transfer AS (PARTITION BY ts, from_bank, account, amount_paid)
QUALIFY preference = 1

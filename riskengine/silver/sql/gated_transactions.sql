-- Every raw transfer with its time read and the faults that would keep it out of silver.
SELECT *,
       if(txn_timestamp ~ '^\d{4}/\d\d/\d\d ([01]\d|2[0-3]):\d\d$',
          try_strptime(txn_timestamp, '%Y/%m/%d %H:%M'), NULL) AS ts,
       NOT coalesce(isfinite(amount_paid) AND amount_paid > 0, false) AS bad_amount,
       ts IS NULL AS bad_timestamp,
       coalesce(is_laundering NOT IN (0, 1), false) AS bad_label,
       NOT (bad_amount OR bad_timestamp OR bad_label) AS is_valid
FROM raw_transactions

-- uses: transfer_features
SELECT account_id, from_bank, txn_time, amount,
       coalesce((COLUMNS('^f_(.*)') - avg(COLUMNS('^f_(.*)')) OVER ())
                / nullif(stddev_pop(COLUMNS('^f_(.*)')) OVER (), 0), 0) AS 'z_\1'
FROM transfer_features

-- uses: gated_transactions, transfer_copies, silver_transactions
SELECT (SELECT count(*) FROM raw_transactions) AS raw_rows,
       (SELECT count(*) FROM gated_transactions WHERE NOT is_valid) AS rejected_rows,
       (SELECT count(*) FROM transfer_copies WHERE preference > 1) AS duplicate_rows,
       count(*) AS silver_rows,
       count(*) FILTER (is_laundering = 1) AS laundering_count,
       100 * laundering_count / nullif(silver_rows, 0) AS laundering_rate_pct,
       count(*) FILTER (is_cross_currency) AS cross_currency_count,
       count(*) FILTER (is_high_value_wire) AS high_value_wire_count,
       count(*) FILTER (payment_format = 'Wire') AS wire_count,
       count(*) FILTER (payment_format = 'Wire' AND is_laundering = 1) AS wire_laundering_count,
       100 * wire_laundering_count / nullif(wire_count, 0) AS wire_rate_pct
FROM silver_transactions

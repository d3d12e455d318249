-- uses: csv_rows
SELECT file_name, line_no, landing_date,
       field['timestamp'] AS txn_timestamp,
       try_cast(field['from_bank'] AS BIGINT) AS from_bank, field['account'] AS account,
       try_cast(field['to_bank'] AS BIGINT) AS to_bank, field['account_1'] AS account_1,
       try_cast(field['amount_received'] AS DOUBLE) AS amount_received,
       field['receiving_currency'] AS receiving_currency,
       try_cast(field['amount_paid'] AS DOUBLE) AS amount_paid,
       field['payment_currency'] AS payment_currency, field['payment_format'] AS payment_format,
       try_cast(field['is_laundering'] AS INT) AS is_laundering
FROM csv_rows
WHERE dataset = 'transactions'
  AND list_bool_and([coalesce(field[n], '0') ~ '^-?\d+$' FOR n IN ['from_bank', 'to_bank', 'is_laundering']])
  AND list_bool_and([coalesce(field[n], '0') ~ '^-?\d+(\.\d+)?$' FOR n IN ['amount_received', 'amount_paid']])

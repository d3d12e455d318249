-- uses: csv_rows
SELECT file_name, line_no, landing_date, field['account_number'] AS account_number,
       try_cast(field['bank_id'] AS BIGINT) AS bank_id, field['bank_name'] AS bank_name,
       field['entity_id'] AS entity_id, field['entity_name'] AS entity_name,
       field['entity_type'] AS entity_type
FROM csv_rows
WHERE dataset = 'accounts' AND coalesce(field['bank_id'], '0') ~ '^-?\d+$'

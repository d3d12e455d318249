-- uses: csv_columns, csv_records
SELECT file_name, name AS column_name, dataset, delivered_on, expected_type,
       ['bigint', 'double', 'string'][max(narrowest)] AS observed_type,
       count(narrowest) AS value_count,
       count(*) FILTER (is_misfit) AS misfit_count,
       min(line_no) FILTER (is_misfit) AS first_misfit_line,
       misfit_count > 0 AS has_drifted
FROM (
    SELECT c.file_name, name, c.dataset, header.delivered_on, line.line_no, line.fields[position] AS value,
           if(name IN ('from_bank', 'to_bank', 'is_laundering', 'bank_id', 'volume'), 'bigint', 'double')
               AS expected_type,
           CASE WHEN regexp_full_match(value, '-?\d+') AND try_cast(value AS BIGINT) IS NOT NULL THEN 1
                WHEN regexp_full_match(value, '-?\d+(\.\d+)?') THEN 2
                WHEN value IS NOT NULL THEN 3 END AS narrowest,
           narrowest > if(expected_type = 'bigint', 1, 2) AS is_misfit
    FROM csv_columns c
    JOIN csv_records header ON header.file_name = c.file_name AND header.line_no = 1
    LEFT JOIN csv_records line
        ON line.file_name = c.file_name AND len(line.fields) = width AND line.line_text <> header.line_text
    WHERE c.dataset = 'transactions'
              AND name IN ('from_bank', 'to_bank', 'is_laundering', 'amount_received', 'amount_paid')
       OR c.dataset = 'accounts' AND name = 'bank_id'
       OR c.dataset = 'stocks'
              AND name IN ('open', 'high', 'low', 'close', 'volume', 'dividends', 'stock_splits')
)
GROUP BY file_name, name, dataset, delivered_on, expected_type

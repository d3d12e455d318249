-- Each line that has as many fields as its header, as a map from column name to text.
-- uses: csv_records, csv_columns
SELECT file_name, line_no, dataset, delivered_on AS landing_date,
       map(names, [fields[p] FOR p IN positions]) AS field
FROM csv_records
JOIN (
    SELECT file_name, dataset, width, list(name) AS names, list(position) AS positions
    FROM (
        SELECT file_name, dataset, width, name, min(position) AS position
        FROM csv_columns WHERE name IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
) USING (file_name, dataset)
WHERE line_no <> 1 AND len(fields) = width

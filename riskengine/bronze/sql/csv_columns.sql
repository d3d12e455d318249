-- The normalised name at each position of each file's header.
-- uses: csv_records
SELECT file_name, dataset, position, width, name || if(earlier > 0, '_' || earlier, '') AS name
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, name ORDER BY position) - 1 AS earlier
    FROM (
        SELECT file_name, dataset, len(fields) AS width, generate_subscripts(fields, 1) AS position,
               translate(lower(unnest(fields)), ' .', '__') AS name
        FROM csv_records
        WHERE line_no = 1
    )
)

-- The unquoted fields of every line that is well-formed CSV.
SELECT *, [
    nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
    FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
] AS fields
FROM source_file_lines
WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')

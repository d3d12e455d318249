-- uses: csv_columns
SELECT file_name, name AS column_name, h.dataset, h.delivered_on,
       if(is_expected, 'missing', 'added') AS drift_kind
FROM (SELECT DISTINCT file_name, name, true AS is_present FROM csv_columns WHERE name IS NOT NULL)
FULL JOIN (
    SELECT file_name, true AS is_expected, unnest(CASE dataset
        WHEN 'transactions' THEN [
            'timestamp', 'from_bank', 'account', 'to_bank', 'account_1', 'amount_received',
            'receiving_currency', 'amount_paid', 'payment_currency', 'payment_format', 'is_laundering']
        WHEN 'accounts' THEN ['bank_name', 'bank_id', 'account_number', 'entity_id', 'entity_name']
        ELSE ['date', 'open', 'high', 'low', 'close', 'volume', 'dividends', 'stock_splits']
    END) AS name
    FROM source_file_lines
    WHERE line_no = 1
) USING (file_name, name)
JOIN (SELECT * FROM source_file_lines WHERE line_no = 1) h USING (file_name)
WHERE (is_present IS NULL OR is_expected IS NULL) AND h.dataset IN ('transactions', 'accounts', 'stocks')

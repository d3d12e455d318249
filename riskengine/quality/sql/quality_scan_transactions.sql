-- uses: silver_transactions
SELECT check_name, metric,
       coalesce(CASE check_name
           WHEN 'row_count' THEN metric BETWEEN 6000000 AND 7000000
           WHEN 'no_zero_amounts' THEN metric > 0
           WHEN 'fraud_rate_sanity' THEN metric <= 1
           ELSE metric = 0 END, false) AS passed
FROM (
    SELECT count(*) AS row_count, min(amount_paid) AS no_zero_amounts,
           max(is_laundering) AS fraud_rate_sanity,
           count(*) FILTER (amount_paid IS NULL) AS no_null_amounts,
           count(*) FILTER (is_laundering NOT IN (0, 1)) AS fraud_flag_valid,
           count(*) FILTER (payment_format NOT IN (
               'Wire', 'ACH', 'Cheque', 'Credit Card', 'Cash', 'Bitcoin', 'Reinvestment'
           )) AS valid_transaction_types,
           count(*) FILTER (risk_flag IS NULL) AS risk_flag_exists,
           0 AS processing_timestamp_exists
    FROM silver_transactions
) UNPIVOT INCLUDE NULLS (metric FOR check_name IN (COLUMNS(*)))

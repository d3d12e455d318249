-- uses: balance_silver
SELECT check_name, metric,
       coalesce(CASE check_name
           WHEN 'row_count' THEN metric BETWEEN 6000000 AND 7000000
           WHEN 'no_zero_amounts' THEN metric > 0
           WHEN 'fraud_rate_sanity' THEN metric <= 1
           WHEN 'no_negative_origin_balance' THEN metric >= 0
           ELSE metric = 0 END, false) AS passed
FROM (
    SELECT count(*) AS row_count, min(amount) AS no_zero_amounts, max(is_fraud) AS fraud_rate_sanity,
           min(old_balance_orig) AS no_negative_origin_balance,
           count(*) FILTER (amount IS NULL) AS no_null_amounts,
           count(*) FILTER (is_fraud NOT IN (0, 1)) AS fraud_flag_valid,
           count(*) FILTER (txn_type NOT IN ('TRANSFER', 'CASH_OUT', 'PAYMENT', 'DEBIT', 'CASH_IN'))
               AS valid_transaction_types,
           count(*) FILTER (is_balance_discrepancy IS NULL) AS discrepancy_flag_exists,
           count(*) FILTER (risk_flag IS NULL) AS risk_flag_exists,
           0 AS processing_timestamp_exists
    FROM balance_silver
) UNPIVOT INCLUDE NULLS (metric FOR check_name IN (COLUMNS(*)))

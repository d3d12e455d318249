-- uses: flagged_account_transactions
SELECT account_id, breakdown, category, count(*) AS transaction_count,
       count(*) FILTER (is_fraud = 1) AS laundering_count, sum(amount) AS total_amount
FROM (
    SELECT *, 'hour' AS breakdown, strftime(txn_time, '%H') AS category FROM flagged_account_transactions
    UNION ALL
    SELECT *, 'format', payment_format FROM flagged_account_transactions WHERE payment_format IS NOT NULL
)
GROUP BY ALL

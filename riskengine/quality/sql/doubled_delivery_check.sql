SELECT delivery_date, sum(copies)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (appearance > 1) AS resent_keys,
       row_count / distinct_keys AS copies_per_key, copies_per_key >= 2 AS is_doubled,
       row_count / lag(row_count) OVER (ORDER BY delivery_date) AS ratio_to_previous
FROM (
    SELECT ingestion_timestamp::DATE AS delivery_date, count(*) AS copies,
           row_number() OVER (
               PARTITION BY txn_timestamp, from_bank, account, amount_paid ORDER BY delivery_date
           ) AS appearance
    FROM raw_transactions
    GROUP BY delivery_date, txn_timestamp, from_bank, account, amount_paid
)
GROUP BY 1

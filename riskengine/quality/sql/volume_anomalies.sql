-- uses: daily_transaction_summary
SELECT *, (total_transactions - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM (
    SELECT transaction_date, coalesce(d.total_transactions, 0) AS total_transactions,
           avg(coalesce(d.total_transactions, 0)) OVER baseline AS baseline_mean,
           stddev_samp(coalesce(d.total_transactions, 0)) OVER baseline AS baseline_stddev
    FROM (
        SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE
                   AS transaction_date
        FROM daily_transaction_summary
    )
    LEFT JOIN daily_transaction_summary d USING (transaction_date)
    WINDOW baseline AS (ORDER BY transaction_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)

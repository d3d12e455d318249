-- uses: silver_transactions
SELECT account, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS transfer_count,
       sum(amount_paid) AS total_amount, count(*) FILTER (hour(ts) NOT BETWEEN 9 AND 16) AS off_hours_count
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account ORDER BY ts) AS burst
    FROM (
        SELECT *, ts > lag(ts) OVER (PARTITION BY account ORDER BY ts) + INTERVAL 24 HOUR AS after_pause
        FROM silver_transactions
        WHERE account IS NOT NULL AND amount_paid >= 9000 AND amount_paid < 10000
    )
)
GROUP BY account, burst
HAVING count(*) >= 3

-- uses: transfer_versions
SELECT version_no, ts::DATE AS transaction_date, as_of, count(*) AS total_transactions,
       count(*) FILTER (is_laundering = 1) AS laundering_count,
       count(*) FILTER (risk_flag) AS flagged_count, sum(amount_paid) AS total_amount
FROM transfer_versions
GROUP BY ALL

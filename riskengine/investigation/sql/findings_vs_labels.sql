-- uses: final_findings
SELECT risk_level,
       CASE WHEN ai_confidence >= 0.85 THEN 'HIGH' WHEN ai_confidence >= 0.6 THEN 'MEDIUM' ELSE 'LOW' END
           AS confidence_band,
       count(*) AS finding_count, count(*) FILTER (is_laundering = 1) AS confirmed_count,
       confirmed_count / finding_count AS precision_rate,
       confirmed_count / nullif(sum(confirmed_count) OVER (), 0) AS recall_rate
FROM (
    FROM final_findings
    QUALIFY run_date = max(run_date) OVER (PARTITION BY account_id, from_bank, txn_time, amount)
)
GROUP BY 1, 2

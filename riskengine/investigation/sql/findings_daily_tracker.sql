-- uses: final_findings
SELECT run_date, count(*) AS finding_count,
       count(*) FILTER (recommended_action = 'FILE_SAR') AS sar_count,
       count(*) FILTER (recommended_action = 'FREEZE') AS freeze_count,
       count(DISTINCT account_id) FILTER (recommended_action = 'FILE_SAR') AS sar_accounts,
       sum(if(recommended_action = 'FILE_SAR', amount, 0)) AS sar_amount,
       count(*) FILTER (regulatory_flag = 'POTENTIAL_LAYERING') AS layering_count,
       count(*) FILTER (regulatory_flag = 'STRUCTURING') AS structuring_count,
       count(*) FILTER (regulatory_flag = 'CLEAR') AS clear_count,
       avg(ai_confidence) AS avg_confidence
FROM final_findings
GROUP BY 1

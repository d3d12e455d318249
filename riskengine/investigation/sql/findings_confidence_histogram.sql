-- uses: final_findings
SELECT regulatory_flag, least(floor(ai_confidence * 10), 9) / 10 AS confidence_from,
       count(*) AS finding_count, sum(amount) AS total_amount
FROM final_findings
GROUP BY 1, 2

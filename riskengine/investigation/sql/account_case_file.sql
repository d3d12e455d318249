-- uses: investigation_queue, peer_ranking, account_context, cross_bank_flow, entity_laundering_profile
SELECT account_id, q.priority_score, q.total_amount, q.entity_name, peer_rank, c.transaction_count,
       off_hours_count, primary_from_bank, primary_to_bank,
       f.transaction_count AS corridor_transactions, f.laundering_rate_pct AS corridor_rate_pct,
       CASE entity_type_encoded WHEN 0 THEN 'Corporation' WHEN 1 THEN 'Partnership'
            WHEN 2 THEN 'Sole Proprietorship' ELSE 'Unknown' END AS entity_type,
       e.total_volume_usd AS entity_volume, e.laundering_rate_pct AS entity_rate_pct,
       banks_involved AS entity_banks
FROM investigation_queue q
LEFT JOIN peer_ranking USING (account_id)
LEFT JOIN account_context c USING (account_id)
LEFT JOIN cross_bank_flow f ON from_bank = primary_from_bank AND to_bank = primary_to_bank
LEFT JOIN entity_laundering_profile e ON e.entity_name = q.entity_name
WHERE account_id IS NOT NULL

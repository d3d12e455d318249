-- uses: investigation_queue
SELECT account_id, entity_name, bank_name, indicator_count, total_amount, max_amount, is_laundering,
       priority_score
FROM investigation_queue

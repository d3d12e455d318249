-- uses: investigation_queue
SELECT row_number() OVER (ORDER BY total_amount DESC, account_id)::INT AS peer_rank,
       account_id, entity_name, bank_name, total_amount, indicator_count, cross_currency_count,
       high_value_wire_count, priority_score
FROM investigation_queue
QUALIFY peer_rank <= 25

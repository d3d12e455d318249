-- uses: silver_transactions, investigation_queue
SELECT ts, from_bank, account, amount_paid, t.is_laundering, risk_flag AS is_high_risk,
       if(ts > max(ts) OVER () - INTERVAL 7 DAY, coalesce(priority_score, 0), NULL)::DOUBLE AS aml_score
FROM silver_transactions t
LEFT JOIN investigation_queue ON account = account_id

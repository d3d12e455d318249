-- The compliance report without its count of alerts, which depends on the model.
-- uses: final_findings, silver_accounts, silver_transactions, medallion_full_run
SELECT account_id, entity_name, recommended_action, transaction_type, reasoning_summary,
       count(*) OVER own AS open_findings,
       sum(amount) OVER own AS amount_at_risk,
       min(run_date) FILTER (recommended_action = 'FILE_SAR') OVER own + 30 AS sar_due,
       sum(amount) OVER () AS total_at_risk,
       (SELECT count(*) FROM silver_transactions) AS reviewed_count,
       (SELECT max(figure) FROM medallion_full_run WHERE stage = 'report')::INT AS failed_checks
FROM (
    FROM final_findings
    QUALIFY run_date = max(run_date) OVER (PARTITION BY account_id, from_bank, txn_time, amount)
)
LEFT JOIN silver_accounts ON account_number = account_id
WHERE recommended_action <> 'CLEAR'
WINDOW own AS (PARTITION BY account_id)
QUALIFY row_number() OVER (own ORDER BY recommended_action, amount DESC, txn_time, from_bank) = 1

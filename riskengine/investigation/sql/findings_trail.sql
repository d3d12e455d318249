-- The trail of the findings without their model score, which SQL cannot state.
-- uses: judged_replies, transfer_copies, aml_rule_flags
SELECT run_date, account_id, from_bank, txn_time, amount, reply_id, assessed_at, rule_flag,
       kept.is_laundering, source_label, copy_count, first_ingested_at,
       ingestion_timestamp AS kept_ingested_at, data_source, job_version,
       kept_ingested_at > assessed_at AND kept_ingested_at > first_ingested_at AS resent_after_assessment
FROM judged_replies
JOIN aml_rule_flags USING (account_id, from_bank, txn_time, amount)
JOIN (
    SELECT *, account AS account_id, ts AS txn_time, amount_paid AS amount,
           count(*) OVER copies AS copy_count, min(ingestion_timestamp) OVER copies AS first_ingested_at
    FROM transfer_copies
    WINDOW copies AS (PARTITION BY ts, from_bank, account, amount_paid)
    QUALIFY preference = 1
) kept USING (account_id, from_bank, txn_time, amount)
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY run_date, account_id, from_bank, txn_time, amount ORDER BY assessed_at DESC, reply_id DESC
) = 1

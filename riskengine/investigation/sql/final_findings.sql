-- The findings without their model score, which SQL cannot state.
-- uses: judged_replies, transaction_market_context
SELECT r.* EXCLUDE (reply_id, assessed_at, reason), is_market_stress_day AS market_stress_day
FROM judged_replies r
JOIN transaction_market_context ON transaction_date = txn_time::DATE
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY run_date, account_id, from_bank, txn_time, amount ORDER BY assessed_at DESC, reply_id DESC
) = 1

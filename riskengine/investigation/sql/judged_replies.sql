-- Each reply once, with its answers, its transfer's format and label, and why it cannot be used.
-- uses: silver_transactions
SELECT reply_id, assessed_at, assessed_at::DATE AS run_date, account AS account_id, from_bank,
       ts AS txn_time, amount_paid AS amount, payment_format AS transaction_type, is_laundering,
       (body ->> 'risk_level') AS risk_level, (body ->> 'regulatory_flag') AS regulatory_flag,
       (body ->> 'recommended_action') AS recommended_action,
       if(json_type(body, 'confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(body ->> 'confidence' AS DOUBLE), NULL) AS ai_confidence,
       (body ->> 'reasoning') AS reasoning_summary,
       CASE WHEN body IS NULL THEN 'not_json'
            WHEN risk_level IN ('HIGH', 'MEDIUM', 'LOW') IS NOT true THEN 'bad_risk_level'
            WHEN regulatory_flag IN ('POTENTIAL_LAYERING', 'STRUCTURING', 'CLEAR') IS NOT true
                THEN 'bad_regulatory_flag'
            WHEN recommended_action IN ('FILE_SAR', 'FREEZE', 'MONITOR', 'CLEAR') IS NOT true
                THEN 'bad_recommended_action'
            WHEN (ai_confidence BETWEEN 0 AND 1) IS NOT true THEN 'bad_confidence'
            WHEN risk_flag IS NULL THEN 'unknown_transfer' END AS reason
FROM (
    SELECT *, if(json_valid(braced), braced, NULL) AS body
    FROM (SELECT DISTINCT *, regexp_extract(reply_text, '(?s)\{.*\}') AS braced FROM assessor_replies)
)
LEFT JOIN silver_transactions USING (ts, from_bank, account, amount_paid)

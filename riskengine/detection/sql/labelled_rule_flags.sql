-- uses: transfer_features, cross_bank_flow
SELECT *, greatest(rule1_flag, rule2_flag, rule3_flag) AS rule_flag
FROM (
    SELECT account_id, from_bank, txn_time, amount, coalesce(is_fraud = 1, false) AS is_positive,
           (amount > 100000 AND f_is_wire = 1)::INT AS rule1_flag,
           (f_is_cross_currency = 1 AND amount > avg(amount) OVER ())::INT AS rule2_flag,
           coalesce((laundering_rate_pct > 0.5)::INT, 0) AS rule3_flag
    FROM transfer_features
    LEFT JOIN cross_bank_flow USING (from_bank, to_bank)
)

SELECT step, name_orig, name_dest, amount, txn_type,
       old_orig AS old_balance_orig, new_orig AS new_balance_orig,
       old_dest AS old_balance_dest, new_dest AS new_balance_dest, is_fraud, is_flagged_fraud,
       floor(step / 24)::INT AS day_of_simulation,
       (step % 24 + 24) % 24 AS hour_of_simulation,
       list_position(['TRANSFER', 'CASH_OUT', 'PAYMENT', 'DEBIT', 'CASH_IN'], txn_type) - 1 AS type_encoded,
       round((old_orig - amount - new_orig)::DECIMAL(38, 9), 2)::DOUBLE AS balance_gap,
       round((new_orig - old_orig)::DECIMAL(38, 9), 2)::DOUBLE AS balance_diff_orig,
       round((new_dest - old_dest)::DECIMAL(38, 9), 2)::DOUBLE AS balance_diff_dest,
       balance_gap <> 0 AS is_balance_discrepancy,
       coalesce(txn_type IN ('TRANSFER', 'CASH_OUT') AND amount > mean_amount, false) AS risk_flag
FROM (
    SELECT *, avg(amount) OVER () AS mean_amount,
           if(isfinite(old_balance_orig), old_balance_orig, NULL) AS old_orig,
           if(isfinite(new_balance_orig), new_balance_orig, NULL) AS new_orig,
           if(isfinite(old_balance_dest), old_balance_dest, NULL) AS old_dest,
           if(isfinite(new_balance_dest), new_balance_dest, NULL) AS new_dest
    FROM mobile_transactions
    WHERE isfinite(amount) AND amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY step, name_orig, name_dest, amount
        ORDER BY txn_type, old_balance_orig, new_balance_orig, old_balance_dest, new_balance_dest,
                 is_fraud, is_flagged_fraud
    ) = 1
)

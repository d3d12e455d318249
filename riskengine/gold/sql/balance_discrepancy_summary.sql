-- uses: balance_silver
SELECT step, name_orig AS account_id, name_dest, amount, txn_type, old_balance_orig, new_balance_orig,
       old_balance_dest, new_balance_dest, balance_gap, is_fraud
FROM balance_silver
WHERE is_balance_discrepancy

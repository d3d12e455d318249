-- uses: flagged_account_transactions
SELECT account_id, count(*) AS transaction_count, sum(amount) AS total_amount, max(amount) AS max_amount,
       count(*) FILTER (is_cross_currency) AS cross_currency_count,
       count(*) FILTER (is_high_value_wire) AS high_value_wire_count,
       count(*) FILTER (is_fraud = 1) AS laundering_count,
       count(*) FILTER (hour(txn_time) NOT BETWEEN 9 AND 16) AS off_hours_count,
       count(DISTINCT from_bank) AS from_bank_count, count(DISTINCT to_bank) AS to_bank_count,
       list_sort(list_distinct(list(payment_currency))) AS currencies_paid,
       list_sort(list_distinct(list(receiving_currency))) AS currencies_received,
       first(from_bank ORDER BY from_uses DESC, from_bank) AS primary_from_bank,
       first(to_bank ORDER BY to_uses DESC, to_bank) AS primary_to_bank
FROM (
    SELECT *, count(from_bank) OVER (PARTITION BY account_id, from_bank) AS from_uses,
           count(to_bank) OVER (PARTITION BY account_id, to_bank) AS to_uses
    FROM flagged_account_transactions
)
GROUP BY 1

-- uses: silver_transactions, silver_accounts
SELECT account AS account_id, entity_name, bank_name, indicator_count,
       round(total::DECIMAL(38, 7), 2)::DOUBLE AS total_amount,
       round(largest::DECIMAL(38, 7), 2)::DOUBLE AS max_amount,
       cross_currency_count, high_value_wire_count, confirmed::INT AS is_laundering, txn_formats,
       confirmed::INT AS flag_confirmed_fraud, repeated::INT AS flag_multi_risk,
       least(100, CASE WHEN confirmed AND repeated THEN 90 WHEN confirmed THEN 80 ELSE 70 END
                  + least(20, greatest(0, trunc((log10(total) - 4) / 3 * 20))))::INT AS priority_score
FROM (
    SELECT account, count(*) AS indicator_count, fsum(amount_paid) AS total, max(amount_paid) AS largest,
           count(*) FILTER (is_cross_currency) AS cross_currency_count,
           count(*) FILTER (is_high_value_wire) AS high_value_wire_count,
           list_sort(list_distinct(list(payment_format))) AS txn_formats,
           count(*) FILTER (is_laundering = 1) > 0 AS confirmed, count(*) >= 2 AS repeated
    FROM silver_transactions
    WHERE risk_flag
    GROUP BY 1
)
LEFT JOIN silver_accounts ON account = account_number
WHERE confirmed OR repeated

-- uses: fraud_rate_by_type
SELECT payment_format,
       CASE WHEN payment_format = 'Wire' THEN 'Integration'
            WHEN payment_format IN ('ACH', 'Reinvestment') THEN 'Layering'
            WHEN payment_format = 'Cheque' THEN 'Structuring'
            WHEN payment_format = 'Credit Card' THEN 'Placement'
            ELSE 'Unknown' END AS aml_typology,
       total_transactions, fraud_count AS laundering_count, fraud_rate_pct AS laundering_rate_pct,
       row_number() OVER (ORDER BY fraud_rate_pct DESC, fraud_count DESC, payment_format)::INT AS rate_rank
FROM fraud_rate_by_type

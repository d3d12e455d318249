-- uses: balance_silver
SELECT row_number() OVER (ORDER BY discrepancy_count DESC, total_amount_transacted DESC, account_id)::INT
           AS risk_rank, *
FROM (
    SELECT name_orig AS account_id, count(*) AS total_transactions,
           count(*) FILTER (is_balance_discrepancy) AS discrepancy_count,
           round(fsum(amount)::DECIMAL(38, 7), 2)::DOUBLE AS total_amount_transacted
    FROM balance_silver
    WHERE name_orig IS NOT NULL
    GROUP BY 1
    HAVING discrepancy_count >= 2
)
QUALIFY risk_rank <= 20

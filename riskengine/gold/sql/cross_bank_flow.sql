-- uses: silver_transactions, silver_accounts
SELECT from_bank, to_bank,
       coalesce(s.bank_name, 'Institution ' || from_bank) AS from_bank_name,
       coalesce(r.bank_name, 'Institution ' || to_bank) AS to_bank_name,
       transaction_count, total_volume_usd, laundering_count,
       round(1e6 * laundering_count / transaction_count) / 1e4 AS laundering_rate_pct,
       cross_currency_count
FROM (
    SELECT from_bank, to_bank, count(*) AS transaction_count, sum(amount_paid) AS total_volume_usd,
           count(*) FILTER (is_laundering = 1) AS laundering_count,
           count(*) FILTER (is_cross_currency) AS cross_currency_count,
           min(account) AS sender, min(account_1) AS receiver
    FROM silver_transactions
    GROUP BY 1, 2
    HAVING count(*) > 100
)
LEFT JOIN silver_accounts s ON sender = s.account_number
LEFT JOIN silver_accounts r ON receiver = r.account_number

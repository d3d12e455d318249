-- uses: silver_transactions
(
    SELECT 'bank' AS list_kind, from_bank::VARCHAR AS candidate, count(*) AS ach_laundering_count,
           from_bank IN (SELECT bank_id FROM watched_banks) AS already_listed
    FROM silver_transactions
    WHERE payment_format = 'ACH' AND is_laundering = 1 AND from_bank IS NOT NULL
    GROUP BY from_bank
    ORDER BY count(*) DESC, from_bank
    LIMIT 10
)
UNION ALL
SELECT 'account', account, count(*), account IN (SELECT account_number FROM watched_accounts)
FROM silver_transactions
WHERE payment_format = 'ACH' AND is_laundering = 1 AND account IN (
    SELECT account FROM silver_transactions WHERE payment_format = 'Wire' AND amount_paid > 200000
)
GROUP BY account

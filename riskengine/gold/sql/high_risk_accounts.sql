-- uses: silver_transactions
SELECT account AS account_id, count(*) AS total_transactions, count(*) AS indicator_count,
       fsum(amount_paid) AS total_amount_transacted
FROM silver_transactions
WHERE risk_flag
GROUP BY 1
HAVING count(*) >= 2

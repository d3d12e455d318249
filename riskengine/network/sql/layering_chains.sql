-- Lists every chain, which only small data allows.
-- uses: silver_transactions
WITH RECURSIVE steps AS (
    FROM silver_transactions WHERE is_cross_currency AND account <> account_1
), chains AS (
    SELECT *, 1 AS chain_length, ts AS origin_ts, account AS origin_account FROM steps
    UNION
    SELECT s.*, chain_length + 1, origin_ts, origin_account
    FROM chains c
    JOIN steps s ON s.account = c.account_1 AND s.payment_currency = c.receiving_currency
                AND s.ts > c.ts AND s.ts <= c.ts + INTERVAL 72 HOUR
)
SELECT ts, from_bank, account, amount_paid, account_1, chain_length, origin_ts, origin_account
FROM chains
WHERE chain_length >= 2
QUALIFY row_number() OVER (
    PARTITION BY ts, from_bank, account, amount_paid ORDER BY chain_length DESC, origin_ts, origin_account
) = 1

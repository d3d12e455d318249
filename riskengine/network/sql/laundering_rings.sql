-- Follows the links from every account, which only small data allows.
-- uses: silver_transactions
WITH RECURSIVE links AS (
    FROM silver_transactions WHERE is_laundering = 1 AND account <> account_1
), neighbours AS (
    SELECT account AS a, account_1 AS b FROM links UNION SELECT account_1, account FROM links
), reached AS (
    SELECT a AS account_id, a AS other FROM neighbours
    UNION
    SELECT account_id, b FROM reached JOIN neighbours ON other = a
), members AS (
    SELECT account_id, min(other) AS ring_id, count(*) AS ring_accounts FROM reached GROUP BY 1
)
SELECT *
FROM members
JOIN (
    SELECT ring_id, count(*) AS ring_transfers, sum(amount_paid) AS ring_amount
    FROM links JOIN members ON account = account_id
    GROUP BY 1
) USING (ring_id)

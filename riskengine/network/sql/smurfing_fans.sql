-- uses: silver_transactions
WITH contacts AS (
    SELECT unnest([account, account_1]) AS account_id, unnest(['out', 'in']) AS direction,
           unnest([account_1, account]) AS other, ts, is_laundering, amount_paid
    FROM silver_transactions
    WHERE payment_format = 'ACH' AND account <> account_1
)
SELECT account_id, direction, count(DISTINCT other) AS counterparty_count,
       opened AS first_ts, max(ts) AS last_ts, count(*) AS transfer_count,
       count(*) FILTER (is_laundering = 1) AS laundering_count, sum(amount_paid) AS total_amount
FROM (SELECT DISTINCT account_id, direction, ts AS opened FROM contacts)
JOIN contacts USING (account_id, direction)
WHERE ts BETWEEN opened AND opened + INTERVAL 72 HOURS
GROUP BY account_id, direction, opened
HAVING counterparty_count >= 5
QUALIFY row_number() OVER (PARTITION BY account_id, direction ORDER BY counterparty_count DESC, opened) = 1

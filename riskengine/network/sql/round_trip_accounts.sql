-- Lists every path, which only small data allows.
-- uses: silver_transactions
WITH RECURSIVE links AS (
    FROM silver_transactions WHERE risk_flag AND account <> account_1
), paths AS (
    SELECT account AS origin, ts AS departed, account_1 AS place, ts AS arrived, 1 AS hops FROM links
    UNION
    SELECT origin, departed, account_1, ts, hops + 1
    FROM paths
    JOIN links ON account = place AND ts > arrived AND ts <= departed + INTERVAL 7 DAY
    WHERE hops < 5
)
SELECT origin AS account_id, min(hops) AS fewest_hops, min(departed) AS first_departure,
       min(arrived) AS first_return
FROM paths
WHERE place = origin
GROUP BY 1

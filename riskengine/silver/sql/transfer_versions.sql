-- The silver transfers as they stood 14, 7 and 0 days before the last delivery.
-- uses: transfer_copies
SELECT *
FROM (
    SELECT version_no, (SELECT max(ingestion_timestamp) FROM raw_transactions) - to_days(age) AS as_of
    FROM (VALUES (1, 14), (2, 7), (3, 0)) versions(version_no, age)
)
JOIN transfer_copies ON ingestion_timestamp <= as_of
QUALIFY preference = min(preference) OVER (PARTITION BY version_no, ts, from_bank, account, amount_paid)

-- uses: entity_laundering_profile
SELECT entity_type_encoded, count(*) AS entity_count, sum(laundering_count)::BIGINT AS total_laundering,
       round(sum(round(1e4 * laundering_rate_pct)) / count(*)) / 1e4 AS avg_laundering_rate,
       sum(total_volume_usd) AS total_volume,
       round(100 * sum(banks_involved) / count(*)) / 100 AS avg_banks_involved
FROM entity_laundering_profile
GROUP BY 1

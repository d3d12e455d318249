-- uses: transfer_versions
SELECT *, 100 * (current_value / nullif(baseline_value, 0) - 1) AS change_pct,
       coalesce(abs(change_pct) > 10, false) AS has_drifted
FROM (
    SELECT unnest(['mean', 'stddev', 'minimum', 'maximum', 'null_rate']) AS metric_name,
           unnest([avg(was), stddev_samp(was), min(was), max(was), avg(was * 0)]) AS baseline_value,
           unnest([avg(now), stddev_samp(now), min(now), max(now), avg(now * 0)]) AS current_value
    FROM (
        SELECT count(*) FILTER (is_laundering = 1) > 0 AS confirmed, count(*) >= 2 AS repeated,
               least(100, CASE WHEN confirmed AND repeated THEN 90 WHEN confirmed THEN 80 ELSE 70 END
                   + least(20, greatest(0, trunc((log10(fsum(amount_paid)) - 4) / 3 * 20)))) AS score,
               if(version_no = 2, score, NULL) AS was, if(version_no = 3, score, NULL) AS now
        FROM transfer_versions
        WHERE risk_flag
        GROUP BY version_no, account
        HAVING confirmed OR repeated
    )
)

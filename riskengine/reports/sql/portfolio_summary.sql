-- uses: investigation_queue
SELECT count(*) AS total_flagged_accounts,
       count(*) FILTER (is_laundering = 1) AS confirmed_laundering_accounts,
       count(*) FILTER (flag_confirmed_fraud = 1) AS sar_eligible_accounts,
       count(*) FILTER (flag_multi_risk = 1) AS multi_indicator_accounts,
       round(100 * sum(priority_score) / count(*)) / 100 AS avg_priority_score,
       max(priority_score) AS max_priority_score,
       coalesce(sum(total_amount), 0) AS total_exposure_usd,
       coalesce(sum(cross_currency_count), 0)::BIGINT AS total_cross_currency_txns,
       coalesce(sum(high_value_wire_count), 0)::BIGINT AS total_high_value_wires,
       100 * confirmed_laundering_accounts / nullif(count(*), 0) AS confirmation_rate_pct,
       100 * sar_eligible_accounts / nullif(count(*), 0) AS sar_rate_pct
FROM investigation_queue

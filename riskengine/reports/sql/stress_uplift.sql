-- uses: transaction_market_context
SELECT count(*) FILTER (stress) AS stress_days, count(*) FILTER (NOT stress) AS calm_days,
       coalesce(avg(intensity) FILTER (stress), 0) AS stress_intensity,
       coalesce(avg(intensity) FILTER (NOT stress), 0) AS calm_intensity,
       coalesce(avg(laundering_count) FILTER (stress), 0) AS stress_laundering,
       coalesce(avg(laundering_count) FILTER (NOT stress), 0) AS calm_laundering,
       if(stress_intensity > calm_intensity AND calm_intensity > 0,
          (stress_intensity / calm_intensity - 1) * 100, NULL) AS uplift_pct
FROM (
    SELECT is_market_stress_day AS stress, laundering_intensity_vs_10d_avg AS intensity, laundering_count
    FROM transaction_market_context
)

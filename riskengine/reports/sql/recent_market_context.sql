-- uses: transaction_market_context
SELECT *, count(*) FILTER (is_market_stress_day) OVER () AS recent_stress_days,
       avg(laundering_intensity_vs_10d_avg) OVER () AS recent_avg_intensity
FROM (
    SELECT transaction_date, laundering_count, cross_currency_count,
           coalesce(bank_a_daily_return_pct, 0) AS bank_a_daily_return_pct,
           coalesce(bank_b_daily_return_pct, 0) AS bank_b_daily_return_pct, is_market_stress_day,
           coalesce(laundering_intensity_vs_10d_avg, 0) AS laundering_intensity_vs_10d_avg
    FROM transaction_market_context
    ORDER BY transaction_date DESC
    LIMIT 10
)

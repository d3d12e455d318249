-- uses: silver_stocks
SELECT *, rank() OVER (ORDER BY total_return_pct DESC NULLS LAST)::INT AS performance_rank,
       CASE WHEN total_return_pct > 30 THEN 'STRONG GAIN'
            WHEN total_return_pct > 0 THEN 'MODERATE GAIN'
            WHEN total_return_pct IS NOT NULL THEN 'LOSS' END AS trend
FROM (
    SELECT ticker,
           round(closes[1]::DECIMAL(38, 9), 2)::DOUBLE AS start_price,
           round(closes[-1]::DECIMAL(38, 9), 2)::DOUBLE AS latest_price,
           round(list_max(closes)::DECIMAL(38, 9), 2)::DOUBLE AS peak_price,
           round(list_min(closes)::DECIMAL(38, 9), 2)::DOUBLE AS trough_price,
           round(((closes[-1] - closes[1]) / nullif(closes[1], 0) * 100)::DECIMAL(38, 11), 4)::DOUBLE
               AS total_return_pct,
           avg_daily_return_pct, len(closes) AS trading_days
    FROM (
        SELECT ticker, list(close_price ORDER BY trade_date) AS closes,
               avg(daily_return) AS avg_daily_return_pct
        FROM silver_stocks
        GROUP BY 1
    )
)

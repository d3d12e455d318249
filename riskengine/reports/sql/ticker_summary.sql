-- uses: silver_stocks
SELECT ticker, count(*) AS trading_days, avg(close_price) AS avg_close,
       avg(daily_return) AS avg_daily_return_pct, avg(price_range) AS avg_daily_range
FROM silver_stocks
GROUP BY 1

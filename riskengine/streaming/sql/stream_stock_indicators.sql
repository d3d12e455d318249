-- uses: silver_stocks
SELECT ticker, trade_date, close_price, daily_return, price_change, moving_avg_7d, moving_avg_30d
FROM silver_stocks

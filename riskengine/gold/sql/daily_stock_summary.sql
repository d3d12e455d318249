-- uses: silver_stocks
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume,
       daily_return AS daily_return_pct
FROM silver_stocks

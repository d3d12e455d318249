-- uses: silver_stocks
SELECT ticker, trade_date, close_price,
       stddev_samp(close_price) OVER (series ROWS 6 PRECEDING) AS volatility_7d,
       stddev_samp(close_price) OVER (series ROWS 29 PRECEDING) AS volatility_30d
FROM silver_stocks
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)

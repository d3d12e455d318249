-- uses: silver_stocks
SELECT ticker, trade_date, close_price,
       avg(close_price) OVER (series ROWS 6 PRECEDING) AS ma_7d,
       avg(close_price) OVER (series ROWS 29 PRECEDING) AS ma_30d
FROM silver_stocks
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)

SELECT ingestion_timestamp::DATE AS landing_date, file_name, ticker, trade_date,
       open_price, high_price, low_price, close_price, volume
FROM raw_stock_prices
QUALIFY rank() OVER (ORDER BY landing_date DESC, file_name = 'stocks_raw.csv' DESC, file_name DESC) = 1

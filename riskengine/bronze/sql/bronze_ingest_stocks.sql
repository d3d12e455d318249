-- uses: csv_rows
SELECT file_name, line_no, landing_date, regexp_replace(file_name, '\.csv$', '') AS ticker,
       field['date'] AS trade_date,
       try_cast(field['open'] AS DOUBLE) AS open_price, try_cast(field['high'] AS DOUBLE) AS high_price,
       try_cast(field['low'] AS DOUBLE) AS low_price, try_cast(field['close'] AS DOUBLE) AS close_price,
       try_cast(field['volume'] AS BIGINT) AS volume,
       try_cast(field['dividends'] AS DOUBLE) AS dividends,
       try_cast(field['stock_splits'] AS DOUBLE) AS stock_splits
FROM csv_rows
WHERE dataset = 'stocks'
  AND coalesce(field['volume'], '0') ~ '^-?\d+$'
  AND list_bool_and([
      coalesce(field[n], '0') ~ '^-?\d+(\.\d+)?$'
      FOR n IN ['open', 'high', 'low', 'close', 'dividends', 'stock_splits']
  ])

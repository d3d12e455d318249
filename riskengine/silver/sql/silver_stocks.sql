-- Figures pass through a decimal so that exact halves round up.
SELECT ticker, day AS trade_date, o AS open_price, h AS high_price, l AS low_price, c AS close_price,
       volume, dividends, stock_splits,
       round(((c - o) / nullif(o, 0) * 100)::DECIMAL(38, 11), 4)::DOUBLE AS daily_return,
       round((c - lag(c) OVER series)::DECIMAL(38, 9), 4)::DOUBLE AS price_change,
       coalesce(c > o, false) AS is_positive_day,
       round((h - l)::DECIMAL(38, 9), 4)::DOUBLE AS price_range,
       round((avg(c) OVER (series ROWS 6 PRECEDING))::DECIMAL(38, 9), 4)::DOUBLE AS moving_avg_7d,
       round((avg(c) OVER (series ROWS 29 PRECEDING))::DECIMAL(38, 9), 4)::DOUBLE AS moving_avg_30d
FROM (
    SELECT *, if(trade_date[:10] ~ '^\d{4}-\d\d-\d\d$', try_cast(trade_date[:10] AS DATE), NULL) AS day,
           if(isfinite(open_price), open_price, NULL) AS o, if(isfinite(high_price), high_price, NULL) AS h,
           if(isfinite(low_price), low_price, NULL) AS l, if(isfinite(close_price), close_price, NULL) AS c
    FROM raw_stock_prices
    WHERE day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, day
        ORDER BY ingestion_timestamp DESC, trade_date, open_price, high_price, low_price, close_price,
                 volume, dividends, stock_splits
    ) = 1
)
WINDOW series AS (PARTITION BY ticker ORDER BY day)

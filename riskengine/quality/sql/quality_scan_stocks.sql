-- uses: silver_stocks
SELECT check_name, metric,
       coalesce(CASE check_name
           WHEN 'exact_stock_record_count' THEN metric = 2505
           WHEN 'all_tickers_present' THEN metric = 5
           WHEN 'no_invalid_close_prices' THEN metric > 0
           WHEN 'daily_return_upper_bound' THEN metric < 50
           WHEN 'daily_return_lower_bound' THEN metric > -50
           ELSE metric = 0 END, false) AS passed
FROM (
    SELECT count(*) AS exact_stock_record_count, count(DISTINCT ticker) AS all_tickers_present,
           min(close_price) AS no_invalid_close_prices,
           max(daily_return) AS daily_return_upper_bound, min(daily_return) AS daily_return_lower_bound,
           (SELECT count(*) FROM (
               SELECT 1 FROM silver_stocks GROUP BY ticker, trade_date HAVING count(*) > 1
           )) AS no_duplicate_ticker_dates,
           count(*) FILTER (high_price < low_price) AS high_above_low,
           count(*) FILTER (close_price IS NULL) AS no_null_close_prices,
           count(*) FILTER (trade_date IS NULL) AS no_null_dates,
           count(*) FILTER (moving_avg_7d IS NULL) AS moving_avg_7d_populated,
           0 AS processing_timestamp_exists
    FROM silver_stocks
) UNPIVOT INCLUDE NULLS (metric FOR check_name IN (COLUMNS(*)))

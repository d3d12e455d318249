-- uses: daily_transaction_summary, silver_stocks
SELECT d.* EXCLUDE (unique_senders, wire_transfer_count),
       a.close_price AS bank_a_close, a.daily_return AS bank_a_daily_return_pct,
       a.price_range AS bank_a_volatility,
       b.close_price AS bank_b_close, b.daily_return AS bank_b_daily_return_pct,
       b.price_range AS bank_b_volatility,
       coalesce(a.daily_return < 0 AND b.daily_return < 0, false) AS is_market_stress_day,
       round(1e4 * laundering_count * count(*) OVER recent / nullif(sum(laundering_count) OVER recent, 0))
           / 1e4 AS laundering_intensity_vs_10d_avg
FROM daily_transaction_summary d
LEFT JOIN silver_stocks a ON a.ticker = 'ZBNKA' AND a.trade_date = transaction_date
LEFT JOIN silver_stocks b ON b.ticker = 'ZBNKB' AND b.trade_date = transaction_date
WINDOW recent AS (ORDER BY transaction_date ROWS 9 PRECEDING)

-- uses: cross_bank_flow
SELECT min_transactions,
       row_number() OVER (
           PARTITION BY min_transactions
           ORDER BY laundering_rate_pct DESC, laundering_count DESC, from_bank, to_bank
       )::INT AS corridor_rank,
       from_bank, to_bank, from_bank_name || ' to ' || to_bank_name AS corridor, transaction_count,
       total_volume_usd, laundering_count, laundering_rate_pct, cross_currency_count
FROM cross_bank_flow
JOIN (VALUES (100), (500)) sizes(min_transactions) ON transaction_count > min_transactions
QUALIFY corridor_rank <= 10

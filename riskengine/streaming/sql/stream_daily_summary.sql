-- uses: daily_transaction_summary
SELECT * FROM daily_transaction_summary

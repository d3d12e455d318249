-- uses: silver_transactions, top_risk_accounts
SELECT count(*) AS total_transactions, count(*) FILTER (is_laundering = 1) AS total_fraud,
       total_fraud / nullif(count(*), 0) AS fraud_rate,
       (SELECT count(*) FROM top_risk_accounts) AS flagged_accounts,
       (SELECT coalesce(sum(total_amount_transacted), 0) FROM top_risk_accounts) AS total_exposure
FROM silver_transactions

-- uses: high_risk_accounts
SELECT row_number() OVER (ORDER BY indicator_count DESC, amount DESC, account_id)::INT AS risk_rank,
       account_id, indicator_count, amount AS total_amount_transacted,
       CASE WHEN amount >= 1e6 THEN printf('$%.2fM', round(amount / 1e4) / 100)
            WHEN amount >= 1e3 THEN printf('$%.1fK', round(amount / 100) / 10)
            ELSE printf('$%.0f', round(amount)) END AS amount_label
FROM (SELECT *, round(total_amount_transacted::DECIMAL(38, 7), 2)::DOUBLE AS amount FROM high_risk_accounts)
QUALIFY risk_rank <= 20

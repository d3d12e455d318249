-- The model's features before they are standardised.
-- uses: aml_risk_indicators
SELECT account_id, from_bank, txn_time, amount, to_bank, is_fraud,
       amount AS f_amount, ln(1 + amount) AS f_log_amount,
       coalesce(is_cross_currency::INT, 0) AS f_is_cross_currency,
       coalesce(is_high_value_wire::INT, 0) AS f_is_high_value_wire,
       coalesce((lower(payment_format) ~ '^[\s\pZ]*wire[\s\pZ]*$')::INT, 0) AS f_is_wire,
       coalesce((lower(payment_format) ~ '^[\s\pZ]*ach[\s\pZ]*$')::INT, 0) AS f_is_ach,
       amount * f_is_cross_currency AS f_amount_x_cross_ccy, amount * f_is_wire AS f_amount_x_wire
FROM aml_risk_indicators

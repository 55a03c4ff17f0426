-- uses: exchange_rate_refresh, load_setup.usual, loaded_prices
SELECT loaded_prices.* EXCLUDE (file_no, file_name, line_id),
       round(price * exchange_rate, 2)::DECIMAL(18, 2) AS price_in_nok,
       exchange_rate, target_currency
FROM loaded_prices
LEFT JOIN exchange_rate_refresh ON base_currency = currency AND target_currency = 'NOK'

-- uses: load_setup.usual, loaded_prices, nok_rates
SELECT id, item, round(price * exchange_rate, 2)::DECIMAL(18, 2) AS price,
       target_currency AS currency
FROM loaded_prices LEFT JOIN nok_rates USING (currency)

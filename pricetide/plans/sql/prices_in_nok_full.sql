-- uses: nok_rates
SELECT item_prices.*, round(price * exchange_rate, 2)::DECIMAL(18, 2) AS price_in_nok,
       exchange_rate, target_currency
FROM item_prices LEFT JOIN nok_rates USING (currency)

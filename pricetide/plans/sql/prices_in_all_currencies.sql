SELECT id, target_currency, round(price * exchange_rate, 2)::DECIMAL(18, 2) AS price
FROM item_prices LEFT JOIN currency_conversion_rates ON base_currency = currency

SELECT 'item_prices' AS table_name, true AS is_stored, count(*) AS row_count FROM item_prices
UNION ALL SELECT 'currencies', true, 0
UNION ALL SELECT 'currency_conversion_rates', true, 0

-- uses: price_versions
SELECT id, system_timestamp, currency, lag(price) OVER w AS old_price, price AS new_price,
       CASE WHEN price >= 2 * old_price THEN 'up' WHEN 2 * price <= old_price THEN 'down' END
           AS direction
FROM price_versions WINDOW w AS (PARTITION BY id ORDER BY system_timestamp)
QUALIFY direction IS NOT NULL AND old_price > 0 AND currency = lag(currency) OVER w

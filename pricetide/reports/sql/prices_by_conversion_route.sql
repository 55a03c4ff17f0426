WITH RECURSIVE stored AS (
    SELECT base_currency AS a, target_currency AS b, exchange_rate::DOUBLE AS rate
    FROM currency_conversion_rates WHERE exchange_rate > 0
),
hops AS (
    FROM stored
    UNION ALL
    FROM (SELECT s.b AS a, s.a AS b, 1 / rate FROM stored AS s) ANTI JOIN stored USING (a, b)
),
routes(currency, hop_count, route, factor) USING KEY (currency) AS (
    SELECT 'NOK', 0, 'NOK', 1::DOUBLE
    UNION ALL
    SELECT a, min(hop_count) + 1, a || '>' || arg_min(route, b), arg_min(rate * factor, b)
    FROM routes JOIN hops ON b = currency
    WHERE a NOT IN (SELECT currency FROM recurring.routes)
    GROUP BY a
)
SELECT id, currency, hop_count, route, price::DOUBLE * factor AS price_in_nok
FROM item_prices LEFT JOIN routes USING (currency)

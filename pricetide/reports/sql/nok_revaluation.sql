-- uses: guarded_price_backfill, prices_in_nok_full, nok_quotes
SELECT id, price_in_nok AS old_nok, round(n.price * last_rate, 2)::DECIMAL(18, 2) AS new_nok,
       (round(n.price * r.exchange_rate, 2) - old_nok)::DECIMAL(18, 2) AS price_effect,
       (new_nok - round(n.price * r.exchange_rate, 2))::DECIMAL(18, 2) AS rate_effect
FROM guarded_price_backfill AS n
LEFT JOIN nok_rates AS r USING (currency)
LEFT JOIN (
    SELECT currency, last(exchange_rate ORDER BY fetched_at, response_id) AS last_rate
    FROM nok_quotes GROUP BY ALL
) USING (currency)
JOIN prices_in_nok_full USING (id)

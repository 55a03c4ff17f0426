-- uses: price_versions, nok_quotes
SELECT id, item, price, currency, system_timestamp,
       round(price * exchange_rate, 2)::DECIMAL(18, 2) AS price_in_nok
FROM price_versions
LEFT JOIN (
    SELECT currency, last(exchange_rate ORDER BY fetched_at, response_id) AS exchange_rate
    FROM nok_quotes WHERE fetched_at <= TIMESTAMPTZ '2024-10-15 00:00:00+00' GROUP BY ALL
) USING (currency)
WHERE system_timestamp <= TIMESTAMPTZ '2024-10-15 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY system_timestamp DESC) = 1

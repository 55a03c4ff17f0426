-- uses: nok_quotes
SELECT currency, day, last(exchange_rate ORDER BY fetched_at, response_id) AS exchange_rate
FROM nok_quotes GROUP BY ALL

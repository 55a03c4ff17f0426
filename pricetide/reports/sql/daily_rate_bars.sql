-- uses: quotes
SELECT base_currency, target_currency, fetched_at::DATE AS rate_date,
       first(exchange_rate ORDER BY fetched_at, response_id) AS open_rate,
       max(exchange_rate) AS high_rate, min(exchange_rate) AS low_rate,
       last(exchange_rate ORDER BY fetched_at, response_id) AS close_rate,
       count(*) AS quote_count
FROM quotes GROUP BY ALL

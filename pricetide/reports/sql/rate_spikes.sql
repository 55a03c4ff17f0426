-- uses: quotes
SELECT response_id, target_currency, base_currency, fetched_at, exchange_rate,
       lag(exchange_rate) OVER w AS previous_rate, lead(exchange_rate) OVER w AS next_rate
FROM quotes
WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY fetched_at, response_id)
QUALIFY previous_rate IS NOT NULL AND next_rate IS NOT NULL
    AND (exchange_rate > 2 * greatest(previous_rate, next_rate)
         OR 2 * exchange_rate < least(previous_rate, next_rate))

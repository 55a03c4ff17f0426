-- uses: sound_changes, nok_quotes
SELECT line_id, id, price, sound_changes.currency, updated_at, quoted_at, exchange_rate,
       round(price * exchange_rate, 2)::DECIMAL(18, 2) AS price_in_nok
FROM sound_changes
ASOF LEFT JOIN (
    SELECT currency, fetched_at AS quoted_at, arg_max(exchange_rate, response_id) AS exchange_rate
    FROM nok_quotes GROUP BY ALL
) AS q ON q.currency = sound_changes.currency AND updated_at >= quoted_at

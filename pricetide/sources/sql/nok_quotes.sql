-- uses: quotes
SELECT base_currency AS currency, fetched_at, fetched_at::DATE AS day, response_id, exchange_rate
FROM quotes WHERE target_currency = 'NOK'

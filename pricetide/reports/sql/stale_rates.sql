-- uses: quotes
WITH pairs AS (
    SELECT base_currency, target_currency, last_quoted_at, exchange_rate IS NOT NULL AS is_stored,
           epoch_us((SELECT max(fetched_at) FROM rate_responses)) - epoch_us(last_quoted_at) AS age
    FROM currency_conversion_rates
    FULL JOIN (
        SELECT base_currency, target_currency, max(fetched_at) AS last_quoted_at
        FROM quotes GROUP BY ALL
    ) USING (base_currency, target_currency)
)
SELECT base_currency, target_currency, last_quoted_at, age // 3600000000 AS age_hours, is_stored,
       (SELECT count(*) FROM item_prices WHERE currency = base_currency) AS item_count
FROM pairs WHERE age IS NULL OR age > 72 * 3600000000

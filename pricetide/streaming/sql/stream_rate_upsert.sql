-- uses: quotes
SELECT base_currency, target_currency, exchange_rate, fetched_at AS quoted_at
FROM (
    FROM currency_conversion_rates
    UNION ALL BY NAME
    FROM quotes
    WHERE base_currency IN (SELECT code FROM currencies)
      AND target_currency IN (SELECT code FROM currencies)
)
QUALIFY row_number() OVER (
    PARTITION BY base_currency, target_currency
    ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1

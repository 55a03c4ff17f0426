-- uses: quotes
SELECT * FROM quotes WHERE base_currency <> target_currency
QUALIFY row_number() OVER (
    PARTITION BY run_id, base_currency, target_currency
    ORDER BY fetched_at DESC, response_id DESC) = 1

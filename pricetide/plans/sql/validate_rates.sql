-- uses: quotes
SELECT response_id, base_currency, target_currency, exchange_rate FROM quotes

-- uses: rate_entries
SELECT response_id, target_currency, base_currency, exchange_rate, reject_reason FROM rate_entries

-- uses: rate_entries
SELECT response_id, base_currency, target_currency, rate_text FROM rate_entries

-- uses: prices_in_nok_full
SELECT id, currency, exchange_rate, target_currency FROM prices_in_nok_full

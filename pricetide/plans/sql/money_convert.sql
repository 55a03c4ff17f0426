-- uses: prices_in_nok_full
SELECT id, price, currency, price_in_nok FROM prices_in_nok_full

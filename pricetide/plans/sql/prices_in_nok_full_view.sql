-- uses: prices_in_nok_full
SELECT * FROM prices_in_nok_full

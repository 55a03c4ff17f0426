-- uses: prices_in_nok
SELECT * FROM prices_in_nok

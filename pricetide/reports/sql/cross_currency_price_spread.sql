-- uses: prices_in_nok_full
SELECT item, count(*) AS listing_count, count(DISTINCT currency) AS currency_count,
       min(price_in_nok) AS min_nok, max(price_in_nok) AS max_nok,
       first(currency ORDER BY price_in_nok, currency) AS cheapest_currency,
       first(currency ORDER BY price_in_nok DESC, currency) AS dearest_currency,
       max_nok::DOUBLE / min_nok::DOUBLE AS spread
FROM prices_in_nok_full WHERE price_in_nok > 0 GROUP BY item HAVING currency_count > 1

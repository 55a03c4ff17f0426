-- uses: prices_in_nok_full
SELECT currency,
       (row_number() OVER (PARTITION BY currency ORDER BY price_in_nok DESC, id))::INTEGER
           AS price_rank,
       id, item, price, price_in_nok
FROM prices_in_nok_full WHERE price_in_nok IS NOT NULL QUALIFY price_rank <= 10

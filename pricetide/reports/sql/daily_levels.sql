-- uses: nok_quotes
SELECT currency, day, median(exchange_rate::VARCHAR::DOUBLE) AS level
FROM nok_quotes WHERE currency <> 'NOK' GROUP BY ALL

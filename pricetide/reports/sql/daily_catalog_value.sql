-- uses: version_spans, daily_closes
WITH stock AS (
    SELECT value_date, currency, count(*) AS item_count, sum(price)::DECIMAL(28, 2) AS total_price
    FROM (SELECT DISTINCT fetched_at::DATE AS value_date FROM rate_responses)
    JOIN version_spans ON since::DATE <= value_date AND value_date < until::DATE
    GROUP BY ALL
)
SELECT stock.*, exchange_rate, total_price::DOUBLE * exchange_rate::DOUBLE AS total_nok
FROM stock ASOF LEFT JOIN daily_closes AS c ON c.currency = stock.currency AND value_date >= day

-- uses: version_spans
WITH weeks AS (SELECT DISTINCT date_trunc('week', system_timestamp) AS monday FROM sound_changes),
standing AS MATERIALIZED (
    SELECT midnight, id, currency, price::DOUBLE AS price
    FROM (SELECT monday AS midnight FROM weeks UNION SELECT monday + INTERVAL 7 DAY FROM weeks)
    JOIN version_spans ON since < midnight AND midnight <= until
    WHERE price > 0
)
SELECT a.currency, monday::DATE AS week_start, count(*) AS matched_items,
       exp(avg(ln(b.price / a.price))) AS price_ratio,
       100 * product(price_ratio) OVER (PARTITION BY a.currency ORDER BY monday) AS price_index
FROM weeks
JOIN standing AS a ON a.midnight = monday
JOIN standing AS b ON b.midnight = monday + INTERVAL 7 DAY
 AND b.id = a.id AND b.currency = a.currency
GROUP BY a.currency, monday

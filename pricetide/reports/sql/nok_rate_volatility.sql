-- uses: daily_closes
WITH calendar AS (
    SELECT currency, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS rate_date
    FROM daily_closes WHERE currency <> 'NOK' GROUP BY currency
),
filled AS (
    SELECT c.currency, rate_date, exchange_rate AS close_rate, day < rate_date AS carried,
           ln(exchange_rate / lag(exchange_rate) OVER (PARTITION BY c.currency ORDER BY rate_date))
               AS log_return
    FROM calendar AS c ASOF JOIN daily_closes AS d ON c.currency = d.currency AND rate_date >= day
)
SELECT *,
       CASE WHEN count(log_return) OVER w = 7 THEN stddev_samp(log_return) OVER w END AS volatility
FROM filled WINDOW w AS (PARTITION BY currency ORDER BY rate_date ROWS 6 PRECEDING)

-- uses: daily_levels
WITH lines AS (
    SELECT currency, count(*) AS day_count, max(day) AS last_day,
           regr_slope(ln(level), day - DATE '2024-01-01') AS slope,
           regr_intercept(ln(level), day - DATE '2024-01-01') AS intercept
    FROM daily_levels GROUP BY ALL HAVING day_count >= 3
)
SELECT currency, forecast_date,
       exp(intercept + slope * (forecast_date - DATE '2024-01-01')) AS forecast_rate, day_count
FROM (SELECT *, last_day + unnest(range(1, 8))::INTEGER AS forecast_date FROM lines)

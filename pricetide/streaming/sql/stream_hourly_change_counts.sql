-- uses: sound_changes
SELECT date_trunc('hour', updated_at) AS window_start, currency, count(*) AS change_count,
       count(*) FILTER (system_timestamp > updated_at + INTERVAL 1 HOUR) AS slow_count,
       count(*) FILTER (system_timestamp < updated_at) AS skewed_count,
       min(price) AS min_price, max(price) AS max_price
FROM sound_changes GROUP BY ALL

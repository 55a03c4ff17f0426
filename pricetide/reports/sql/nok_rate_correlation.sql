-- uses: daily_levels
WITH moves AS (
    SELECT *, ln(level / lag(level) OVER (PARTITION BY currency ORDER BY day)) AS change
    FROM daily_levels QUALIFY change IS NOT NULL
)
SELECT a.currency AS currency_a, b.currency AS currency_b, count(*) AS day_count,
       CASE WHEN count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1
            THEN corr(a.change, b.change) END AS correlation
FROM moves AS a JOIN moves AS b ON a.day = b.day AND a.currency < b.currency
GROUP BY ALL HAVING day_count >= 3

-- uses: load_setup.usual, filtered_rows
SELECT allowance_minutes,
       count(*) FILTER (recovered) AS recovered_rows,
       count(DISTINCT id) FILTER (recovered) AS recovered_ids,
       count(*) FILTER (NOT recovered) AS still_dropped
FROM (
    SELECT *, updated_at > mark - to_minutes(allowance_minutes) AS recovered
    FROM (VALUES (5), (60), (1440), (10080)) AS a(allowance_minutes)
    LEFT JOIN filtered_rows ON NOT accepted AND bad_field IS NULL
)
GROUP BY ALL

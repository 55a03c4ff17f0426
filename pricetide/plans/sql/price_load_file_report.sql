-- uses: price_load_change_feed
WITH sizes AS (
    SELECT file_name, count(*) AS row_count, max(system_timestamp) AS max_system_timestamp
    FROM typed_changes GROUP BY ALL
),
effects AS (
    SELECT f.file_name,
           count(*) FILTER (NOT accepted) AS dropped_rows,
           count(*) FILTER (change_type = 'insert') AS inserted_rows,
           count(*) FILTER (change_type = 'update') AS updated_rows,
           count(*) FILTER (accepted AND change_type IS NULL) AS refused_rows
    FROM filtered_rows AS f LEFT JOIN price_load_change_feed USING (line_id) GROUP BY ALL
)
SELECT file_name, status, sizes.* EXCLUDE (file_name), effects.* EXCLUDE (file_name), mark_after
FROM file_outcomes JOIN sizes USING (file_name) LEFT JOIN effects USING (file_name)

-- uses: typed_changes
SELECT file_name, column_name, count(*) AS row_count,
       count(*) FILTER (coalesce(text, '') = '') AS blank_rows,
       count(*) FILTER (bad AND text <> '') AS unreadable_rows,
       min(line_id) FILTER (bad) AS first_bad_line_id
FROM (
    SELECT file_name, line_id,
           unnest(['id', 'item', 'price', 'currency',
                   'created_at', 'updated_at', 'system_timestamp']) AS column_name,
           unnest([raw.id, raw.item, raw.price, raw.currency,
                   raw.created_at, raw.updated_at, raw.system_timestamp]) AS text,
           unnest([id IS NULL, item IS NULL, price IS NULL, currency IS NULL,
                   created_at IS NULL, updated_at IS NULL, system_timestamp IS NULL]) AS bad
    FROM typed_changes
)
GROUP BY ALL

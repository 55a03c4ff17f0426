-- uses: price_load_change_feed
WITH undone AS (
    SELECT id, count(*) AS undone_writes FROM price_load_change_feed
    WHERE file_name >= 'prices_2024-11-15.csv' GROUP BY id
),
earlier AS (
    SELECT * FROM offered_rows WHERE file_no = 0 OR file_name < 'prices_2024-11-15.csv'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY system_timestamp DESC, file_no) = 1
)
SELECT id, item, price, currency, created_at, updated_at, system_timestamp,
       CASE WHEN file_no IS NULL THEN 'delete' ELSE 'restore' END AS action, undone_writes,
       coalesce((SELECT max(mark_after) FROM file_outcomes WHERE file_name < 'prices_2024-11-15.csv'),
                (SELECT start_mark FROM stored_mark)) AS mark
FROM undone LEFT JOIN earlier USING (id)

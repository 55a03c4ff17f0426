-- uses: load_setup.first, filtered_rows
SELECT row_number() OVER (ORDER BY file_no) AS id, 'item_prices_ingestion' AS pipeline_name,
       mark_after AS last_system_timestamp, file_name,
       (SELECT count(DISTINCT f.id) FROM filtered_rows AS f
        WHERE accepted AND f.file_no <= e.file_no) AS item_count
FROM (
    SELECT file_no, file_name, mark_after FROM file_outcomes WHERE status = 'applied'
    UNION ALL
    SELECT 0, NULL, TIMESTAMPTZ '1900-01-01 00:01:00+00'
) AS e

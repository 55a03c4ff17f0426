-- uses: load_setup.usual, file_outcomes
SELECT (SELECT coalesce(max(id), 0) FROM ingestion_checkpoints)
           + row_number() OVER (ORDER BY file_no) AS id,
       'item_prices_ingestion' AS pipeline_name, mark_after AS last_system_timestamp, file_name
FROM (
    SELECT file_no, file_name, mark_after FROM file_outcomes WHERE status = 'applied'
    UNION ALL
    SELECT 0, NULL, start_mark FROM stored_mark
    WHERE 'item_prices_ingestion' NOT IN (SELECT pipeline_name FROM ingestion_checkpoints)
)

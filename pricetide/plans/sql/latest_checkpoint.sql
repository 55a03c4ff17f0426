-- uses: new_log_entries
SELECT * EXCLUDE (updated_at)
FROM (FROM ingestion_checkpoints UNION ALL BY NAME FROM new_log_entries)
WHERE pipeline_name = 'item_prices_ingestion'
ORDER BY updated_at DESC NULLS FIRST, id DESC LIMIT 1

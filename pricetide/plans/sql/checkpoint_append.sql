-- uses: new_log_entries
SELECT * EXCLUDE (updated_at) FROM ingestion_checkpoints UNION ALL BY NAME FROM new_log_entries

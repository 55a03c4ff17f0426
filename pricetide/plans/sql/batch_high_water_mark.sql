-- uses: typed_changes
SELECT file_name, max(system_timestamp) AS max_system_timestamp FROM typed_changes GROUP BY ALL

-- uses: sound_changes
SELECT * EXCLUDE (line_id, file_name), count(*) OVER (PARTITION BY id) AS change_count
FROM sound_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY system_timestamp DESC, file_name, line_id) = 1

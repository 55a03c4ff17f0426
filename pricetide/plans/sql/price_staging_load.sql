-- uses: sound_changes, stored_mark
SELECT * EXCLUDE (line_id, file_name) FROM sound_changes
WHERE updated_at > (SELECT start_mark FROM stored_mark)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY system_timestamp DESC, file_name, line_id) = 1

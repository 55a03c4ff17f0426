-- uses: sound_changes
SELECT DISTINCT * EXCLUDE (line_id, file_name) FROM sound_changes

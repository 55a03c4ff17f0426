-- uses: typed_changes
SELECT * EXCLUDE (file_name, raw) FROM typed_changes

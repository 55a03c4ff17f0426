-- uses: typed_changes
SELECT * EXCLUDE (raw, bad_field) FROM typed_changes WHERE bad_field IS NULL

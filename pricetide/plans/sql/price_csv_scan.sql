-- uses: raw_records.uploads, typed_records
SELECT * EXCLUDE (raw, bad_field) FROM typed_records

-- uses: raw_records.changes, typed_records
SELECT * FROM typed_records

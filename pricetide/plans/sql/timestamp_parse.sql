-- uses: typed_changes
SELECT line_id, raw.created_at AS created_at_text, raw.updated_at AS updated_at_text,
       raw.system_timestamp AS system_timestamp_text, created_at, updated_at, system_timestamp
FROM typed_changes

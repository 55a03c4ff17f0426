-- uses: typed_changes
SELECT file_name, line_id, id,
       [coalesce(f, '') FOR f IN [raw.id, raw.item, raw.price, raw.currency,
                                  raw.created_at, raw.updated_at, raw.system_timestamp]] AS texts
FROM typed_changes

-- uses: typed_changes
SELECT line_id, raw.id AS id_text, id FROM typed_changes

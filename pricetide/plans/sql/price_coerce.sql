-- uses: typed_changes
SELECT line_id, raw.price AS price_text, price FROM typed_changes

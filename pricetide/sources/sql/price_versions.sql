-- uses: sound_changes
SELECT * FROM (FROM item_prices UNION ALL BY NAME FROM sound_changes)
QUALIFY row_number() OVER (
    PARTITION BY id, system_timestamp ORDER BY file_name NULLS FIRST, line_id) = 1

-- uses: filtered_rows
SELECT *, 0 AS file_no FROM item_prices
UNION ALL BY NAME
SELECT * EXCLUDE (raw, bad_field, mark, accepted)
FROM filtered_rows WHERE accepted AND bad_field IS NULL

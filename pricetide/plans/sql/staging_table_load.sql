-- uses: load_setup.usual, filtered_rows
SELECT file_name, id, item, price, currency, created_at, updated_at, system_timestamp
FROM filtered_rows WHERE accepted

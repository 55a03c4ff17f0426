-- uses: load_setup.usual, filtered_rows
SELECT file_name, line_id, updated_at, mark FROM filtered_rows WHERE accepted

-- uses: load_setup.accepted_mark, loaded_prices
SELECT * EXCLUDE (file_no, line_id) FROM loaded_prices

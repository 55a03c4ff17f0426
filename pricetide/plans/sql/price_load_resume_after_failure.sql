-- uses: load_setup.set_aside, loaded_prices
SELECT * EXCLUDE (file_no, line_id) FROM loaded_prices

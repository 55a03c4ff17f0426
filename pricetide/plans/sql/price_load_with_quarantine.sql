-- uses: load_setup.quarantine, loaded_prices
SELECT * EXCLUDE (file_no, file_name) FROM loaded_prices

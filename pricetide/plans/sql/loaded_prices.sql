-- uses: offered_rows
SELECT * FROM offered_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY system_timestamp DESC, file_no, line_id) = 1

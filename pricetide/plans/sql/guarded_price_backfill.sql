-- uses: price_versions
SELECT * EXCLUDE (file_name) FROM price_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY system_timestamp DESC) = 1

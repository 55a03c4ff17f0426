-- uses: load_setup.usual, loaded_prices
WITH newest AS (
    SELECT * FROM filtered_rows WHERE bad_field IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY system_timestamp DESC, file_name, line_id) = 1
)
SELECT id, n.line_id, n.price AS lost_price, n.currency AS lost_currency,
       n.system_timestamp AS lost_system_timestamp,
       l.price AS loaded_price, l.currency AS loaded_currency,
       l.system_timestamp AS loaded_system_timestamp
FROM newest AS n LEFT JOIN loaded_prices AS l USING (id)
WHERE l.id IS NULL OR l.system_timestamp < n.system_timestamp

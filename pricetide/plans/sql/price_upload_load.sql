-- uses: price_upload_check
SELECT id, item, price, currency, created_at, updated_at, system_timestamp, upload_id
FROM (
    FROM item_prices
    UNION ALL BY NAME
    SELECT typed_records.*, received_at
    FROM typed_records
    JOIN price_upload_check USING (upload_id) JOIN price_uploads USING (upload_id)
    WHERE verdict = 'ok'
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY system_timestamp DESC, received_at NULLS FIRST, upload_id) = 1

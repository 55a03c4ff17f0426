-- uses: typed_changes
SELECT 1::BIGINT AS id, 'item_prices_ingestion' AS pipeline_name,
       TIMESTAMPTZ '1900-01-01 00:01:00+00' AS last_system_timestamp,
       count(*) FILTER (updated_at > TIMESTAMPTZ '1900-01-01 00:01:00+00') AS pending_rows
FROM typed_changes

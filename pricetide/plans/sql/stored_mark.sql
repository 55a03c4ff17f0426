SELECT coalesce(arg_max(last_system_timestamp, (updated_at, id)),
                TIMESTAMPTZ '1900-01-01 00:01:00+00') AS start_mark
FROM ingestion_checkpoints WHERE pipeline_name = 'item_prices_ingestion'

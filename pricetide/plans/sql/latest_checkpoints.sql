SELECT pipeline_name, id, last_system_timestamp, updated_at,
       max(last_system_timestamp) OVER whole AS greatest_mark,
       count(*) OVER whole AS entry_count,
       count(*) FILTER (last_system_timestamp < previous) OVER whole AS rewind_count
FROM (
    SELECT *, lag(last_system_timestamp) OVER written AS previous, lead(id) OVER written AS next_id
    FROM ingestion_checkpoints
    WINDOW written AS (PARTITION BY pipeline_name ORDER BY updated_at, id)
)
WINDOW whole AS (PARTITION BY pipeline_name)
QUALIFY next_id IS NULL

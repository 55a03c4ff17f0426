-- The rows of raw_records with typed fields; their text stays in "raw".
WITH parsed AS (
    SELECT * EXCLUDE (id, item, price, currency, created_at, updated_at, system_timestamp),
           r AS raw,
           CASE WHEN regexp_full_match(
                    regexp_replace(r.id, '^\{(.*)\}$', '\1'),
                    '[[:xdigit:]]{32}|[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
                THEN TRY_CAST(r.id AS UUID)::VARCHAR END AS id,
           nullif(r.item, '') AS item,
           CASE WHEN regexp_full_match(r.price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(round(TRY_CAST(r.price AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2))
           END AS price,
           nullif(r.currency, '') AS currency,
           TRY_CAST(regexp_extract(
               COLUMNS(['created_at', 'updated_at', 'system_timestamp']),
               '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$'
           ) AS TIMESTAMPTZ)
    FROM raw_records AS r
)
SELECT *,
       CASE WHEN id IS NULL THEN 'id'
            WHEN item IS NULL THEN 'item'
            WHEN price IS NULL THEN 'price'
            WHEN currency IS NULL THEN 'currency'
            WHEN created_at IS NULL THEN 'created_at'
            WHEN updated_at IS NULL THEN 'updated_at'
            WHEN system_timestamp IS NULL THEN 'system_timestamp' END AS bad_field
FROM parsed

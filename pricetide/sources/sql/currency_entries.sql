WITH members AS (
    SELECT run_id, fetched_at, e.key AS code, e.value AS entry
    FROM currency_responses,
         json_each(CASE WHEN NOT json_valid(body) THEN '{}'
                        WHEN json_type(body) = 'OBJECT' THEN body END) AS e
    QUALIFY row_number() OVER (PARTITION BY run_id, e.key ORDER BY e.id DESC) = 1
)
SELECT run_id, fetched_at, code,
       CASE WHEN json_type(entry, '$.name') = 'VARCHAR' THEN entry ->> 'name' END AS name,
       CASE WHEN json_type(entry, '$.symbol') = 'VARCHAR' THEN entry ->> 'symbol' END AS symbol,
       CASE WHEN json_type(entry) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN name IS NULL THEN 'bad_name'
            WHEN json_type(entry, '$.symbol') IS NULL THEN 'missing_symbol'
            WHEN json_type(entry, '$.symbol') NOT IN ('VARCHAR', 'NULL') THEN 'bad_symbol'
       END AS reject_reason
FROM members

SELECT *,
       CASE WHEN status IS NULL THEN 'no_answer'
            WHEN status <> 200 THEN 'bad_status'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
            WHEN json_type(body, '$.rates') IS DISTINCT FROM 'OBJECT' THEN 'no_rates' END AS failure
FROM rate_responses

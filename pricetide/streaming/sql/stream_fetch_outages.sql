-- uses: judged_responses
WITH numbered AS (
    SELECT *, count(*) FILTER (failure IS NULL) OVER w AS successes,
           lead(fetched_at) OVER w AS next_at
    FROM judged_responses WINDOW w AS (PARTITION BY base_currency ORDER BY fetched_at, response_id)
)
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id, base_currency,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS failure_count,
       last(next_at ORDER BY fetched_at, response_id) AS recovered_at
FROM numbered WHERE failure IS NOT NULL GROUP BY base_currency, successes HAVING count(*) >= 3

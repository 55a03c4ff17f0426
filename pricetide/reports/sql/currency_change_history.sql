-- uses: committed_currencies
WITH flagged AS (
    SELECT *, (name, symbol) IS DISTINCT FROM lag((name, symbol)) OVER (
        PARTITION BY code ORDER BY fetched_at, run_id) AS differs
    FROM committed_currencies
),
numbered AS (
    SELECT *, (count(*) FILTER (differs) OVER (
        PARTITION BY code ORDER BY fetched_at, run_id))::INTEGER AS version_no
    FROM flagged
)
SELECT code, version_no, name, symbol, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY code ORDER BY version_no) AS valid_to,
       count(*) AS run_count
FROM numbered GROUP BY code, version_no, name, symbol

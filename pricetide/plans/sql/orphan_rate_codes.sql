-- uses: staged_rates, committed_currencies
SELECT run_id, code, count(*) FILTER (is_base) AS as_base,
       count(*) FILTER (NOT is_base) AS as_target
FROM (
    SELECT run_id, fetched_at, base_currency AS code, true AS is_base FROM staged_rates
    UNION ALL
    SELECT run_id, fetched_at, target_currency, false FROM staged_rates
) AS m
WHERE code = '' OR (
    code NOT IN (SELECT code FROM currencies)
    AND NOT EXISTS (
        FROM committed_currencies AS c
        WHERE c.code = m.code AND (c.fetched_at, c.run_id) <= (m.fetched_at, m.run_id)))
GROUP BY ALL

-- uses: orphan_rate_codes
SELECT run_id,
       (SELECT count(*) FROM currency_entries AS e
        WHERE e.run_id = r.run_id AND reject_reason IS NULL) AS valid_currencies,
       CASE WHEN run_id IN (SELECT run_id FROM committed_currencies) THEN 'applied'
            WHEN run_id IN (SELECT run_id FROM currency_entries WHERE reject_reason IS NULL)
            THEN 'failed' ELSE 'empty' END AS currency_status,
       coalesce(staged, 0) AS staged_rates,
       CASE WHEN staged IS NULL THEN 'empty'
            WHEN pairs < staged THEN 'duplicate_pair'
            WHEN run_id IN (SELECT run_id FROM orphan_rate_codes) THEN 'unknown_code'
            ELSE 'applied' END AS rate_status
FROM currency_responses AS r
LEFT JOIN (
    SELECT run_id, count(*) AS staged, count(DISTINCT (base_currency, target_currency)) AS pairs
    FROM staged_rates GROUP BY ALL
) USING (run_id)

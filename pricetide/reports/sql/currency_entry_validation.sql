-- uses: currency_entries
SELECT run_id, code, CASE WHEN reject_reason IS NULL THEN name END AS name,
       CASE WHEN reject_reason IS NULL THEN symbol END AS symbol, reject_reason
FROM currency_entries

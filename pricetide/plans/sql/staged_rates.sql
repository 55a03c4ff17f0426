-- uses: quotes, currency_entries
SELECT q.* REPLACE (e.fetched_at AS fetched_at)
FROM quotes AS q JOIN currency_entries AS e ON e.run_id = q.run_id AND code = base_currency
WHERE reject_reason IS NULL

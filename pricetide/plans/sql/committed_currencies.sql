-- uses: currency_entries
SELECT run_id, fetched_at, code, name, nullif(symbol, '') AS symbol
FROM currency_entries WHERE reject_reason IS NULL
QUALIFY NOT bool_or(code = '' OR name = '') OVER (PARTITION BY run_id)

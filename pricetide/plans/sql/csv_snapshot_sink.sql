-- uses: validate_currencies
SELECT run_id, nullif(code, '') AS code, nullif(name, '') AS name, nullif(symbol, '') AS symbol
FROM validate_currencies

-- uses: committed_currencies
SELECT code, name, symbol, code NOT IN (SELECT code FROM currencies) AS is_new
FROM committed_currencies
QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, run_id DESC) = 1

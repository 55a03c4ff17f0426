-- uses: currency_entries
SELECT run_id, code, name, symbol FROM currency_entries

-- uses: upsert_currencies
SELECT code, name, symbol FROM upsert_currencies
UNION ALL
SELECT * FROM currencies ANTI JOIN upsert_currencies USING (code)

-- uses: upsert_rates
SELECT * EXCLUDE (run_id) FROM upsert_rates
UNION ALL
FROM currency_conversion_rates ANTI JOIN upsert_rates USING (base_currency, target_currency)

-- uses: staged_rates
SELECT run_id, fetched_at::DATE AS run_date, nullif(base_currency, '') AS base_currency,
       nullif(target_currency, '') AS target_currency, exchange_rate
FROM staged_rates

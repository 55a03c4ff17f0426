-- uses: staged_rates
SELECT run_id, response_id, base_currency, target_currency, exchange_rate FROM staged_rates

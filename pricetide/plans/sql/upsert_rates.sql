-- uses: refresh_run_report
SELECT base_currency, target_currency, exchange_rate, run_id
FROM staged_rates JOIN refresh_run_report USING (run_id)
WHERE rate_status = 'applied'
QUALIFY row_number() OVER (
    PARTITION BY base_currency, target_currency ORDER BY fetched_at DESC, run_id DESC) = 1

-- uses: rate_snapshot_archive
SELECT base_currency, target_currency, exchange_rate FROM rate_snapshot_archive
WHERE run_id = (SELECT arg_max(run_id, (fetched_at, run_id)) FROM currency_responses)

-- uses: judged_responses
SELECT response_id, run_id, base_currency FROM judged_responses WHERE failure IS NULL

-- uses: judged_responses
SELECT response_id, run_id, base_currency, status, failure AS reason,
       bool_or(failure IS NULL) OVER (PARTITION BY run_id, base_currency) AS recovered
FROM judged_responses QUALIFY failure IS NOT NULL

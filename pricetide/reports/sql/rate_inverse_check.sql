-- uses: run_matrices
SELECT f.run_id, f.base_currency AS currency_a, f.target_currency AS currency_b,
       f.exchange_rate AS forward_rate, b.exchange_rate AS backward_rate,
       forward_rate::DOUBLE * backward_rate::DOUBLE AS round_trip
FROM run_matrices AS f
JOIN run_matrices AS b ON b.run_id = f.run_id
 AND b.base_currency = f.target_currency AND b.target_currency = f.base_currency
WHERE currency_a < currency_b AND abs(round_trip - 1) > 0.001

-- uses: run_matrices
SELECT q.run_id, q.base_currency, q.target_currency, q.exchange_rate,
       median(a.exchange_rate::DOUBLE * b.exchange_rate::DOUBLE) AS cross_rate,
       count(*) AS route_count
FROM run_matrices AS q
JOIN run_matrices AS a ON a.run_id = q.run_id AND a.base_currency = q.base_currency
JOIN run_matrices AS b ON b.run_id = q.run_id
 AND b.base_currency = a.target_currency AND b.target_currency = q.target_currency
GROUP BY ALL
HAVING route_count >= 3 AND abs(q.exchange_rate::DOUBLE - cross_rate) > 0.01 * cross_rate

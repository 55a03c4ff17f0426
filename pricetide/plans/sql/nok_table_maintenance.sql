-- uses: after_all_jobs, prices_in_nok_full
SELECT id, n.item, o.price_in_nok AS old_price, n.price_in_nok AS new_price,
       CASE WHEN o.id IS NULL THEN 'new'
            WHEN (o.item, o.price, o.currency) <> (n.item, n.price, n.currency) THEN 'item'
            ELSE 'rate' END AS cause
FROM after_all_jobs AS n LEFT JOIN prices_in_nok_full AS o USING (id)
WHERE o.item IS DISTINCT FROM n.item OR old_price IS DISTINCT FROM new_price

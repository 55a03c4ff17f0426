-- uses: prices_in_nok_full
SELECT CASE grouping(currency, created_month) WHEN 0 THEN 'month' WHEN 1 THEN 'currency'
            ELSE 'all' END AS group_level,
       currency, created_month, count(*) AS item_count,
       count(*) - count(price_in_nok) AS unconverted_count,
       sum(price_in_nok)::DECIMAL(28, 2) AS total_nok,
       min(price_in_nok) AS min_nok, max(price_in_nok) AS max_nok
FROM (SELECT *, date_trunc('month', created_at)::DATE AS created_month FROM prices_in_nok_full)
GROUP BY ROLLUP (currency, created_month)

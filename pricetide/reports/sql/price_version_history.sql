-- uses: price_versions
WITH starts AS (
    SELECT * FROM price_versions
    QUALIFY (item, price, currency) IS DISTINCT FROM
        lag((item, price, currency)) OVER (PARTITION BY id ORDER BY system_timestamp)
)
SELECT id, (row_number() OVER w)::INTEGER AS period_no, item, price, currency,
       system_timestamp AS valid_from, lead(system_timestamp) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY id ORDER BY system_timestamp)

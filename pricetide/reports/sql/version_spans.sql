-- uses: price_versions
SELECT id, price, currency, system_timestamp AS since,
       lead(system_timestamp, 1, 'infinity') OVER (PARTITION BY id ORDER BY system_timestamp)
           AS until
FROM price_versions

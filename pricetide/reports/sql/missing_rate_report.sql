-- uses: prices_in_nok_full
WITH spellings AS (
    SELECT currency, count(*) AS item_count,
           translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
    FROM prices_in_nok_full WHERE exchange_rate IS NULL GROUP BY currency
),
explained AS (
    SELECT *, CASE WHEN currency IN (SELECT code FROM currencies) THEN 'no_rate'
                   WHEN tidied IN (SELECT code FROM currencies) THEN 'misspelt'
                   ELSE 'unknown' END AS cause
    FROM spellings
)
SELECT currency, item_count, cause, CASE WHEN cause = 'misspelt' THEN tidied END AS suggested_code
FROM explained

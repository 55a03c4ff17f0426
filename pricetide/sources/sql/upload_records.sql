-- Each upload's non-empty records, split into fields. Record 0 is the header.
WITH split AS (
    SELECT upload_id,
           regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^\r\n])+') AS records
    FROM price_uploads
),
numbered AS (
    SELECT upload_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
    FROM split
)
SELECT upload_id, record_no::INTEGER AS record_no,
       [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^,])*)', 1)] AS fields
FROM numbered

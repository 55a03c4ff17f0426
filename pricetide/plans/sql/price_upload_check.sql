-- uses: raw_records.uploads, typed_records
WITH judged AS (
    SELECT upload_id, count(record_no) AS record_count,
           CASE WHEN record_count = 0 THEN 'no_records'
                WHEN bool_or(malformed) THEN 'malformed'
                WHEN count(bad_field) > 0 THEN 'bad_value'
                WHEN count(DISTINCT id) < record_count THEN 'duplicate_id'
                ELSE 'ok' END AS verdict
    FROM headed_uploads LEFT JOIN typed_records USING (upload_id) GROUP BY upload_id
)
SELECT upload_id, coalesce(verdict, 'bad_header') AS verdict, record_count,
       nullif(min(upload_id) OVER (PARTITION BY content), upload_id) AS copy_of
FROM price_uploads LEFT JOIN judged USING (upload_id)

-- uses: upload_records, headed_uploads
SELECT upload_id, record_no, f IS NULL AS malformed,
       f[1] AS id, f[2] AS item, f[3] AS price, f[4] AS currency,
       f[5] AS created_at, f[6] AS updated_at, f[7] AS system_timestamp
FROM (SELECT *, CASE WHEN len(fields) = 7 THEN fields END AS f FROM upload_records)
SEMI JOIN headed_uploads USING (upload_id)
WHERE record_no > 0

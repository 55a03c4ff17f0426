-- uses: record_texts
SELECT file_name, origin_file, count(*) AS resent_rows, count(*) / min(file_rows) AS resent_share
FROM (
    SELECT file_name, min(file_name) OVER (PARTITION BY texts) AS origin_file,
           count(*) OVER (PARTITION BY file_name) AS file_rows
    FROM record_texts
)
WHERE origin_file < file_name GROUP BY ALL

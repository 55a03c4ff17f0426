-- uses: record_texts
SELECT file_name, id, count(*) AS row_count, count(DISTINCT texts[2:]) AS variant_count,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM record_texts WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1

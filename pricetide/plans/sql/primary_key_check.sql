-- uses: load_setup.set_aside, file_outcomes
SELECT file_name, id, count(*) AS row_count
FROM typed_changes JOIN file_outcomes USING (file_name) WHERE updated_at > mark AND id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1

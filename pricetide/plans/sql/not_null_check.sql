-- uses: load_setup.set_aside, file_outcomes
SELECT file_name,
       count(*) - count(COLUMNS('^(id|item|price|currency|.*_at|system_timestamp)$')) AS "null_\1"
FROM typed_changes JOIN file_outcomes USING (file_name) WHERE updated_at > mark GROUP BY file_name

-- uses: file_outcomes
SELECT typed_changes.*, file_no, mark, coalesce(updated_at > mark, false) AS accepted
FROM typed_changes JOIN file_outcomes USING (file_name)
WHERE status IN ('applied', 'skipped')

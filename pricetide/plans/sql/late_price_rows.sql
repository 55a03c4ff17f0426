-- uses: load_setup.usual, filtered_rows
SELECT line_id, file_name, id, updated_at, mark,
       CASE WHEN updated_at < mark THEN 'earlier' WHEN updated_at = mark THEN 'equal'
            ELSE 'blank' END AS reason
FROM filtered_rows WHERE NOT accepted

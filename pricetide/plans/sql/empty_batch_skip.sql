-- uses: load_setup.usual, filtered_rows
SELECT file_name, CASE WHEN bool_or(accepted) THEN 'applied' ELSE 'skipped' END AS status,
       count(*) FILTER (accepted) AS accepted_rows
FROM filtered_rows GROUP BY ALL

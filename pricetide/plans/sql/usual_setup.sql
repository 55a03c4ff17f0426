-- uses: stored_mark
-- One row per file to load, with the rules of the load.
SELECT row_number() OVER (ORDER BY file_name) AS file_no, file_name,
       (SELECT start_mark FROM stored_mark) AS start_mark,
       true AS stops, false AS accepted_mark, false AS quarantines
FROM (SELECT DISTINCT file_name FROM price_changes)

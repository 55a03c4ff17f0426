-- uses: typed_changes
-- The files of load_setup one after another, each judged on its rows.
WITH RECURSIVE feed AS MATERIALIZED (
    SELECT file_no, id, updated_at, system_timestamp, bad_field,
           (updated_at IS NULL AND raw.updated_at <> '')
               OR (system_timestamp IS NULL AND raw.system_timestamp <> '') AS unreadable
    FROM typed_changes JOIN load_setup USING (file_name)
    WHERE bad_field IS NULL OR NOT quarantines
),
steps(file_no, file_name, reason, status, mark, mark_after, stopped) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR,
           min(start_mark), min(start_mark), false
    FROM load_setup
    UNION ALL
    SELECT file_no, file_name,
           CASE WHEN NOT stopped THEN fault END,
           CASE WHEN stopped THEN 'not_run'
                WHEN fault IS NOT NULL THEN 'failed'
                WHEN accepted = 0 THEN 'skipped'
                ELSE 'applied' END AS outcome,
           mark,
           CASE WHEN outcome = 'applied' THEN greatest(mark, newest) ELSE mark END,
           stopped OR (stops AND fault IS NOT NULL)
    FROM (
        SELECT s.file_no, s.file_name, s.stops, p.stopped, p.mark_after AS mark,
               count(*) FILTER (updated_at > p.mark_after) AS accepted,
               max(system_timestamp) FILTER (updated_at > p.mark_after OR NOT accepted_mark)
                   AS newest,
               CASE WHEN bool_or(quarantines) THEN NULL
                    WHEN bool_or(unreadable) THEN 'unreadable_time'
                    WHEN count(bad_field) FILTER (updated_at > p.mark_after) > 0 THEN 'bad_value'
                    WHEN count(DISTINCT id) FILTER (updated_at > p.mark_after) < accepted
                    THEN 'duplicate_id' END AS fault
        FROM steps AS p
        JOIN load_setup AS s ON s.file_no = p.file_no + 1
        LEFT JOIN feed ON feed.file_no = s.file_no
        GROUP BY 1, 2, 3, 4, 5
    )
)
SELECT * FROM steps WHERE file_no > 0

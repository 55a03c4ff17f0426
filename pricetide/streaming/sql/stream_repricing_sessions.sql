-- uses: sound_changes
WITH starts AS (
    SELECT id, updated_at AS session_start FROM sound_changes
    QUALIFY coalesce(
        updated_at > lag(updated_at) OVER (PARTITION BY id ORDER BY updated_at) + INTERVAL 48 HOUR,
        true)
)
SELECT sound_changes.id, session_start, max(updated_at) AS session_end, count(*) AS change_count
FROM sound_changes ASOF JOIN starts ON sound_changes.id = starts.id AND updated_at >= session_start
GROUP BY ALL

-- uses: load_setup.usual, offered_rows
WITH written AS (
    SELECT * FROM offered_rows
    QUALIFY coalesce(system_timestamp > max(system_timestamp) OVER (
        PARTITION BY id ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT line_id, file_name, id,
       CASE WHEN row_number() OVER w = 1 THEN 'insert' ELSE 'update' END AS change_type,
       lag(price) OVER w AS old_price, lag(currency) OVER w AS old_currency,
       price AS new_price, currency AS new_currency, system_timestamp
FROM written
WINDOW w AS (PARTITION BY id ORDER BY file_no)
QUALIFY file_no > 0

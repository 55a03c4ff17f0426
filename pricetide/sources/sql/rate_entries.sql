-- uses: judged_responses
-- Numbers are put in quotes first, because DuckDB too reads them as doubles.
WITH members AS (
    SELECT response_id, run_id, base_currency, fetched_at,
           e.key AS target_currency, e.value ->> '$' AS text
    FROM judged_responses,
         json_each(CASE WHEN failure IS NULL
                        THEN regexp_replace(body, '("\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') END,
                   '$.rates') AS e
    QUALIFY row_number() OVER (PARTITION BY response_id, e.key ORDER BY e.id DESC) = 1
),
numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN text END AS rate_text,
           round(TRY_CAST(rate_text AS DECIMAL(38, 30)), 21) AS rate
    FROM members
)
SELECT * EXCLUDE (text, rate),
       CASE WHEN text IS NULL THEN 'null_rate'
            WHEN rate_text IS NULL THEN 'not_number'
            WHEN rate <= 0 OR rate_text::DOUBLE <= 0 THEN 'not_positive'
            WHEN rate IS NULL OR rate >= 1000000 THEN 'too_large' END AS reject_reason,
       CASE WHEN reject_reason IS NULL THEN rate::DECIMAL(27, 21) END AS exchange_rate
FROM numbers

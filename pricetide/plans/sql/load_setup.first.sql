-- uses: usual_setup
SELECT * REPLACE (TIMESTAMPTZ '1900-01-01 00:01:00+00' AS start_mark) FROM usual_setup

-- uses: usual_setup
SELECT * REPLACE (true AS accepted_mark) FROM usual_setup

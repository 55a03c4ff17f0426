-- uses: usual_setup
SELECT * REPLACE (false AS stops) FROM usual_setup

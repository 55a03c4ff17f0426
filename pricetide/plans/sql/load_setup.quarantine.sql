-- uses: usual_setup
SELECT * REPLACE (true AS quarantines) FROM usual_setup

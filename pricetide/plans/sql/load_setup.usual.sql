-- uses: usual_setup
SELECT * FROM usual_setup

-- uses: load_setup.usual, file_outcomes
SELECT file_name, status, reason FROM file_outcomes

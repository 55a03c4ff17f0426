-- uses: load_setup.usual, file_outcomes
SELECT file_name, mark, mark_after FROM file_outcomes

-- uses: rate_entries
SELECT * EXCLUDE (rate_text, reject_reason) FROM rate_entries WHERE reject_reason IS NULL

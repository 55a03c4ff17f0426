-- uses: orphan_rate_codes
SELECT code, count(*) AS run_count FROM orphan_rate_codes GROUP BY ALL

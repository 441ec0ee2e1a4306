-- uses: run_key_violations
SELECT * EXCLUDE (run) FROM run_key_violations WHERE run = 2

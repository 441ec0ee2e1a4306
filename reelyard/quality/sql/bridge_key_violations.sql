-- uses: run_bridge_violations
SELECT * EXCLUDE (run) FROM run_bridge_violations WHERE run = 2

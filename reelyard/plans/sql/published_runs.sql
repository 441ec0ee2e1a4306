-- The runs that break no key.
-- uses: load_runs, run_key_violations, run_bridge_violations
SELECT run FROM load_runs
EXCEPT SELECT run FROM run_key_violations
EXCEPT SELECT run FROM run_bridge_violations

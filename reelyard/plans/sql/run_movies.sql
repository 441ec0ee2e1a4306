-- The movies table of each run.
-- uses: run_records
SELECT DISTINCT * EXCLUDE (record_no) FROM run_records

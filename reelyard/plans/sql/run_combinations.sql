-- The numbered combinations of each run.
-- uses: list_cells, load_runs, text_members
SELECT *, row_number() OVER (PARTITION BY run, list_name ORDER BY list_text) AS combination_id
FROM (SELECT DISTINCT run, list_name, list_text FROM list_cells JOIN load_runs USING (source))
WHERE list_text IN (SELECT list_text FROM text_members)

-- uses: run_combinations, list_cells
SELECT list_name, list_text,
    row_number() OVER (
        PARTITION BY list_name ORDER BY published.combination_id NULLS LAST, arrived_at, list_text
    ) AS combination_id,
    published.combination_id IS NULL AS is_new, rebuilt.combination_id AS rebuilt_id
FROM (FROM run_combinations WHERE run = 2) AS rebuilt
LEFT JOIN (FROM run_combinations WHERE run = 1) AS published USING (list_name, list_text)
JOIN (SELECT list_name, list_text, min(received_at) AS arrived_at FROM list_cells GROUP BY ALL) USING (list_name, list_text)

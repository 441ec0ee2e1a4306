-- Each live movie once for each distinct member id that it reaches through a bridge.
-- uses: movie_combinations, build_combination_bridges
SELECT DISTINCT * FROM movie_combinations
JOIN build_combination_bridges USING (list_name, combination_id)
WHERE member_id IS NOT NULL

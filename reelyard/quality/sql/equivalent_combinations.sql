-- uses: build_combination_bridges, movie_combinations
WITH sets AS (
    SELECT list_name, combination_id,
        coalesce(array_to_string(list_sort(list_distinct(list(member_id))), ','), '') AS member_ids
    FROM build_combination_bridges
    GROUP BY ALL
)
SELECT list_name, combination_id, member_ids,
    min(combination_id) OVER same AS canonical_id, count(*) OVER same AS variants, coalesce(movies, 0) AS movies
FROM sets
LEFT JOIN (
    SELECT list_name, combination_id, count(*) AS movies FROM movie_combinations GROUP BY ALL
) USING (list_name, combination_id)
WINDOW same AS (PARTITION BY list_name, member_ids)

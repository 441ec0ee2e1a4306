-- The movie, genre and company ids that break a primary key in each run.
-- uses: run_movies, run_members
SELECT run, table_name, key_value, count(*) AS row_count
FROM (
    SELECT run, 'movies' AS table_name, movie_id AS key_value FROM run_movies
    UNION ALL
    SELECT run, list_name, member_id FROM (SELECT DISTINCT run, list_name, member_id, member_name FROM run_members)
)
GROUP BY ALL
HAVING count(*) > 1 OR key_value IS NULL

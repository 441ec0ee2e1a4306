-- uses: ranked_movies, movie_genres
WITH movies AS (
    SELECT position, budget, revenue, rating, year // 10 * 10 AS decade FROM ranked_movies
), by_genre AS (
    SELECT * FROM movies LEFT JOIN (SELECT position, genres_id FROM movie_genres) USING (position)
), levels AS (
    SELECT 'genre_decade' AS grouped_by, * FROM by_genre
    UNION ALL BY NAME SELECT 'genre' AS grouped_by, * EXCLUDE (decade) FROM by_genre
    UNION ALL BY NAME SELECT 'decade' AS grouped_by, * FROM movies
    UNION ALL BY NAME SELECT 'all' AS grouped_by, * EXCLUDE (decade) FROM movies
)
SELECT grouped_by, genres_id, decade, count(*) AS movies,
    sum(budget)::DECIMAL(30, 2) AS total_budget, sum(revenue)::DECIMAL(30, 2) AS total_revenue, avg(rating) AS mean_rating
FROM levels
GROUP BY ALL

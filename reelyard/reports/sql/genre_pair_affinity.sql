-- uses: movie_genres
WITH counted AS (
    SELECT position, genres_id, count(*) OVER (PARTITION BY genres_id) AS movies FROM movie_genres
)
SELECT a.genres_id AS genres_id_a, b.genres_id AS genres_id_b, count(*) AS shared_movies,
    a.movies AS movies_a, b.movies AS movies_b,
    count(*) * (SELECT count(DISTINCT position) FROM counted) / (a.movies * b.movies) AS lift
FROM counted AS a
JOIN counted AS b ON a.position = b.position AND a.genres_id < b.genres_id
GROUP BY a.genres_id, b.genres_id, a.movies, b.movies

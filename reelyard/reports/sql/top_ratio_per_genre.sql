-- uses: movie_genres
SELECT genres_id, row_number() OVER (PARTITION BY genres_id ORDER BY position)::INTEGER AS place,
    movie_id, title, year, budget_revenue_ratio
FROM movie_genres
QUALIFY place <= 100

-- The live movies with their position by ratio, which also tells apart rows that share an id.
-- uses: build_live_movies
SELECT *, row_number() OVER (
    ORDER BY budget_revenue_ratio DESC NULLS LAST, movie_id, title, budget, revenue, year, rating,
        genres_combinations_id, production_companies_combinations_id
) AS position
FROM build_live_movies

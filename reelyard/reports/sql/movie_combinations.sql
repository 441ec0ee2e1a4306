-- Each live movie once for each list in which it has a combination.
-- uses: ranked_movies
UNPIVOT ranked_movies
ON genres_combinations_id AS genres, production_companies_combinations_id AS production_companies
INTO NAME list_name VALUE combination_id

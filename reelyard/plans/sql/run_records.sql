-- Each run's records with an id, as rows of the movies table.
-- uses: rated_records, load_runs, run_combinations
SELECT runs.run, record_no, id AS movie_id, title, budget, revenue, budget_revenue_ratio, year, vote_average AS rating,
    g.combination_id AS genres_combinations_id, c.combination_id AS production_companies_combinations_id
FROM rated_records
JOIN load_runs AS runs USING (source)
LEFT JOIN run_combinations AS g ON g.run = runs.run AND g.list_name = 'genres' AND g.list_text = genres
LEFT JOIN run_combinations AS c
    ON c.run = runs.run AND c.list_name = 'production_companies' AND c.list_text = production_companies

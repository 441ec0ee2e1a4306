-- uses: enrich_top_movies, published_runs
SELECT * FROM enrich_top_movies WHERE 1 IN (FROM published_runs)

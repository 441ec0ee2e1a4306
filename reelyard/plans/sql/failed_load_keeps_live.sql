-- uses: run_movies, published_runs
SELECT * EXCLUDE (run), run AS published_run FROM run_movies WHERE run = (SELECT max(run) FROM published_runs)

-- uses: run_movies
SELECT * EXCLUDE (run) FROM run_movies WHERE run = 1

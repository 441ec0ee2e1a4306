-- uses: ranked_movies
SELECT * EXCLUDE (position), NULL::VARCHAR AS url, NULL::VARCHAR AS abstract FROM ranked_movies WHERE position <= 1000

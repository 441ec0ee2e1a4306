-- uses: movie_addresses
SELECT url, count(DISTINCT movie_id) AS movie_ids, count(DISTINCT title) AS titles,
    min(movie_id) AS first_movie_id, min(year) AS first_year, max(year) AS last_year
FROM movie_addresses
WHERE kind = 'plain' AND url IS NOT NULL
GROUP BY url
HAVING movie_ids > 1

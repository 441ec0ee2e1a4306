-- uses: ranked_movies, plain_findings
SELECT * EXCLUDE (position)
FROM ranked_movies
LEFT JOIN (SELECT position, url, abstract FROM plain_findings WHERE url_valid) USING (position)
WHERE position <= 1000

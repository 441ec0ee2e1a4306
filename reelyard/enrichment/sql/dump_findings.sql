-- uses: ranked_movies, dump_entries
SELECT position, movie_id, title, url, name IS NOT NULL AS url_valid, abstract
FROM ranked_movies
LEFT JOIN (FROM dump_entries WHERE NOT regexp_matches(coalesce(abstract, ''), 'may refer to:|^#REDIRECT')) ON name = title

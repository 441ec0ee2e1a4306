-- uses: ranked_movies, movie_members, published_runs
SELECT movie.movie_id, movie.title,
    coalesce(list(member_id ORDER BY member_id) FILTER (WHERE list_name = 'genres'), []) AS genre_ids,
    coalesce(list(member_id ORDER BY member_id) FILTER (WHERE list_name = 'production_companies'), []) AS company_ids
FROM ranked_movies AS movie
LEFT JOIN movie_members USING (position)
WHERE 1 IN (FROM published_runs)
GROUP BY position, movie.movie_id, movie.title

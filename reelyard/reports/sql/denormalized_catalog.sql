-- uses: ranked_movies, movie_members, build_member_dimensions
SELECT movie_id, title, year, budget_revenue_ratio,
    coalesce(genre_names, []) AS genre_names, coalesce(company_names, []) AS company_names
FROM ranked_movies
LEFT JOIN (
    SELECT position,
        list_sort(list_distinct(list(member_name) FILTER (WHERE list_name = 'genres'))) AS genre_names,
        list_sort(list_distinct(list(member_name) FILTER (WHERE list_name = 'production_companies'))) AS company_names
    FROM movie_members
    JOIN build_member_dimensions USING (list_name, member_id)
    GROUP BY position
) USING (position)

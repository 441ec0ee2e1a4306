-- uses: ranked_movies, address_findings
SELECT movie_id, title, year, coalesce(kind, 'none') AS matched_by, url, abstract
FROM ranked_movies
LEFT JOIN (
    SELECT position, kind, url, abstract FROM address_findings
    WHERE url_valid AND kind <> 'escaped'
    QUALIFY row_number() OVER (PARTITION BY position ORDER BY list_position(['year', 'film', 'plain'], kind)) = 1
) USING (position)

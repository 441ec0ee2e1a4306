-- uses: movie_companies, movie_genres, build_member_dimensions
WITH names AS (
    SELECT member_id AS company_id, min(member_name) AS company_name
    FROM build_member_dimensions
    WHERE list_name = 'production_companies'
    GROUP BY ALL
), main_genres AS (
    SELECT company_id, genres_id AS main_genres_id
    FROM movie_companies
    JOIN movie_genres USING (position)
    GROUP BY company_id, genres_id
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, genres_id) = 1
)
SELECT company_id, company_name, count(*) AS movies, min(year) AS first_year, max(year) AS last_year,
    sum(budget)::DECIMAL(30, 2) AS total_budget, sum(revenue)::DECIMAL(30, 2) AS total_revenue,
    count(*) FILTER (WHERE revenue > 0 AND revenue < budget) AS loss_makers, main_genres_id
FROM movie_companies
LEFT JOIN names USING (company_id)
LEFT JOIN main_genres USING (company_id)
GROUP BY ALL

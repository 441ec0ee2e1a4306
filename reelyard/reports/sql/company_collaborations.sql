-- uses: movie_companies
SELECT a.company_id AS company_id_a, b.company_id AS company_id_b, count(*) AS shared_movies,
    min(a.year) AS first_year, max(a.year) AS last_year, sum(a.revenue)::DECIMAL(30, 2) AS total_revenue
FROM movie_companies AS a
JOIN movie_companies AS b ON a.position = b.position AND a.company_id < b.company_id
GROUP BY ALL

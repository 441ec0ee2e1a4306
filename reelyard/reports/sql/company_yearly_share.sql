-- uses: movie_companies, build_live_movies
WITH sums AS (
    SELECT year, company_id, sum(revenue)::DECIMAL(30, 2) AS revenue FROM movie_companies WHERE revenue > 0 GROUP BY ALL
)
SELECT sums.year, sums.company_id, sums.revenue, sums.revenue::DOUBLE / year_revenue AS revenue_share,
    rank() OVER (PARTITION BY sums.year ORDER BY sums.revenue DESC) AS revenue_rank, earlier.revenue AS previous_revenue
FROM sums
JOIN (SELECT year, sum(revenue)::DOUBLE AS year_revenue FROM build_live_movies WHERE revenue > 0 GROUP BY year) USING (year)
LEFT JOIN sums AS earlier ON earlier.company_id = sums.company_id AND earlier.year = sums.year - 1

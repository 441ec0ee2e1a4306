-- uses: build_live_movies
SELECT year, count(*) AS movies,
    count(*) FILTER (WHERE budget > 0) AS with_budget, count(*) FILTER (WHERE revenue > 0) AS with_revenue,
    (list(budget ORDER BY budget) FILTER (WHERE budget > 0))[(with_budget + 1) // 2] AS median_budget,
    (list(revenue ORDER BY revenue) FILTER (WHERE revenue > 0))[(with_revenue + 1) // 2] AS median_revenue,
    avg(rating) AS mean_rating
FROM build_live_movies
GROUP BY year

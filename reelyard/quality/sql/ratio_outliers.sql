-- uses: build_live_movies
WITH counted AS (
    SELECT movie_id, title, year // 10 * 10 AS decade, budget_revenue_ratio
    FROM build_live_movies
    WHERE year IS NOT NULL AND budget_revenue_ratio IS NOT NULL AND budget > 0 AND revenue > 0
), medians AS (
    SELECT decade, list_sort(list(budget_revenue_ratio))[(count(*) + 1) // 2] AS median_ratio FROM counted GROUP BY decade
)
SELECT counted.*, median_ratio, if(budget_revenue_ratio > median_ratio, 'high', 'low') AS side
FROM counted
JOIN medians USING (decade)
WHERE budget_revenue_ratio > median_ratio::DECIMAL(30, 4) * 100 OR budget_revenue_ratio::DECIMAL(30, 4) * 100 < median_ratio

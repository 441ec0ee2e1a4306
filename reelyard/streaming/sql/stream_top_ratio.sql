-- uses: current_records
SELECT id AS movie_id, row_number() OVER (ORDER BY budget_revenue_ratio DESC NULLS LAST, id)::INTEGER AS place,
    title, budget, revenue, budget_revenue_ratio
FROM current_records
QUALIFY place <= 1000

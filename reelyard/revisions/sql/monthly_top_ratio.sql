-- uses: movie_money_history
WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(revised_at)), max(revised_at), INTERVAL 1 MONTH)))
        AS month_end
    FROM movie_revisions
)
SELECT month_end,
    row_number() OVER (PARTITION BY month_end ORDER BY budget_revenue_ratio DESC NULLS LAST, movie_id)::INT AS place,
    movie_id, budget_revenue_ratio
FROM months
JOIN movie_money_history ON coalesce(valid_from::DATE <= month_end, true) AND coalesce(valid_to::DATE > month_end, true)
QUALIFY place <= 1000

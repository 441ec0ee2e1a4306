-- uses: current_records, last_export_records
SELECT * FROM (
    SELECT id AS movie_id, if(earlier.id IS NULL, 'added', 'changed') AS change_kind,
        CASE WHEN earlier.id IS NOT NULL THEN concat_ws(',',
            CASE WHEN earlier.title IS DISTINCT FROM later.title THEN 'title' END,
            CASE WHEN earlier.budget IS DISTINCT FROM later.budget THEN 'budget' END,
            CASE WHEN earlier.revenue IS DISTINCT FROM later.revenue THEN 'revenue' END,
            CASE WHEN earlier.year IS DISTINCT FROM later.year THEN 'year' END,
            CASE WHEN earlier.vote_average IS DISTINCT FROM later.vote_average THEN 'vote_average' END,
            CASE WHEN earlier.genres IS DISTINCT FROM later.genres THEN 'genres' END,
            CASE WHEN earlier.production_companies IS DISTINCT FROM later.production_companies THEN 'production_companies' END
        ) END AS changed_columns,
        earlier.budget_revenue_ratio AS old_ratio, later.budget_revenue_ratio AS new_ratio
    FROM current_records AS later
    LEFT JOIN last_export_records AS earlier USING (id)
)
WHERE changed_columns IS DISTINCT FROM ''

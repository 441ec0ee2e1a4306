-- uses: last_export_records, rated_records
WITH states AS (
    SELECT * FROM last_export_records
    UNION ALL
    SELECT * FROM rated_records
    WHERE source = 'revision'
    QUALIFY row_number() OVER (PARTITION BY id, revised_at ORDER BY revision_id DESC) = 1
), openings AS (
    SELECT * FROM states
    WINDOW life AS (PARTITION BY id ORDER BY revised_at NULLS FIRST)
    QUALIFY row_number() OVER life = 1
        OR budget IS DISTINCT FROM lag(budget) OVER life
        OR revenue IS DISTINCT FROM lag(revenue) OVER life
)
SELECT id AS movie_id, (row_number() OVER life)::INTEGER AS version_no, budget, revenue, budget_revenue_ratio,
    revised_at AS valid_from, lead(revised_at) OVER life AS valid_to
FROM openings
WINDOW life AS (PARTITION BY id ORDER BY revised_at NULLS FIRST)

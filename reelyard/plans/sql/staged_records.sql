-- The export's records, the revisions and the rejoined records, cleaned. source tells them apart.
-- uses: missing_markers, rejoined_records
WITH raw AS (
    SELECT 'export' AS source, * FROM movie_records
    UNION ALL BY NAME SELECT 'revision' AS source, * FROM movie_revisions
    UNION ALL BY NAME SELECT 'rejoined' AS source, * FROM rejoined_records
), numbers AS (
    SELECT *, regexp_extract(
        COLUMNS('^(id|budget|revenue|vote_average)$'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS '\1_digits'
    FROM raw
)
SELECT source, record_no, tail_record_no, revision_id, revised_at, received_at,
    CASE WHEN TRY_CAST(id_digits AS DECIMAL(38, 18)) = TRY_CAST(id_digits AS DECIMAL(19, 0))
        THEN TRY_CAST(TRY_CAST(id_digits AS DECIMAL(19, 0)) AS BIGINT) END AS id,
    CASE WHEN title NOT IN (FROM missing_markers) THEN title END AS title,
    TRY_CAST(budget_digits AS DECIMAL(20, 2)) AS budget,
    TRY_CAST(revenue_digits AS DECIMAL(20, 2)) AS revenue,
    TRY_CAST(regexp_extract(split_part(release_date, '-', 1), '^ *(\d+) *$', 1) AS INTEGER) AS year,
    TRY_CAST(vote_average_digits AS DECIMAL(10, 4)) AS vote_average,
    CASE WHEN genres NOT IN (FROM missing_markers) THEN genres END AS genres,
    CASE WHEN production_companies NOT IN (FROM missing_markers) THEN production_companies END AS production_companies
FROM numbers

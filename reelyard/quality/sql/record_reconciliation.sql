-- uses: staged_records, run_records
WITH grouped AS (
    SELECT record_no, movie_id, min(record_no) OVER (
        PARTITION BY movie_id, title, budget, revenue, year, rating, genres_combinations_id, production_companies_combinations_id
    ) AS kept_record_no
    FROM run_records
    WHERE run = 1
)
SELECT record_no, movie_id,
    CASE
        WHEN record_no <> kept_record_no THEN 'repeat'
        WHEN count(DISTINCT kept_record_no) OVER (PARTITION BY movie_id) > 1 THEN 'conflict'
        ELSE 'loaded'
    END AS fate,
    kept_record_no
FROM grouped
UNION ALL
SELECT record_no, NULL, 'no_id', NULL FROM staged_records WHERE source = 'export' AND id IS NULL

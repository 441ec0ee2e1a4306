-- uses: staged_records
SELECT record_no, tail_record_no, id, title, budget, revenue, year, vote_average, genres, production_companies
FROM staged_records
WHERE source = 'rejoined' AND id IS NOT NULL
    AND tail_record_no IN (SELECT record_no FROM staged_records WHERE source = 'export' AND id IS NULL)

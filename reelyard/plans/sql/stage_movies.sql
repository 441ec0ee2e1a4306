-- uses: staged_records
SELECT id, title, budget, revenue, year, vote_average, genres, production_companies
FROM staged_records
WHERE source = 'export'

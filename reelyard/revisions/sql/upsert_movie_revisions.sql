-- uses: current_records
SELECT id, title, budget, revenue, year, vote_average, genres, production_companies, revision_id FROM current_records

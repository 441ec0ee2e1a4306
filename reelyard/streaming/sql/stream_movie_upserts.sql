-- uses: newest_revisions
SELECT id, title, budget, revenue, year, vote_average, genres, production_companies, revision_id, revised_at, revisions
FROM newest_revisions

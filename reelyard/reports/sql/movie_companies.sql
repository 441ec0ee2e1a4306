-- uses: movie_members
SELECT *, member_id AS company_id FROM movie_members WHERE list_name = 'production_companies'

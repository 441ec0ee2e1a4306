-- uses: movie_members
SELECT *, member_id AS genres_id FROM movie_members WHERE list_name = 'genres'

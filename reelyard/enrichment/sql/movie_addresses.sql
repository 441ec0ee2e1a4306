-- Each live movie with its plain, film, year and escaped address.
-- uses: ranked_movies
WITH names AS (
    SELECT position, movie_id, title, year, unnest(['plain', 'film', 'year', 'escaped']) AS kind, unnest([
        title,
        title || ' (film)',
        title || ' (' || year || ' film)',
        array_to_string(list_transform(
            regexp_extract_all(title, '(?s).'),
            lambda letter: if(regexp_matches(letter, '[ \w.~:,()!/-]'), letter, regexp_replace(hex(letter), '..', '%\0', 'g'))
        ), '')
    ]) AS name
    FROM ranked_movies
)
SELECT * EXCLUDE (name), 'https://encyclopedia.example/wiki/' || replace(name, ' ', '_') AS url FROM names

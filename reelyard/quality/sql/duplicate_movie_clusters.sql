-- uses: movie_companies
WITH RECURSIVE entries AS (
    SELECT movie_id, year, company_id, regexp_replace(lower(title), '[^\p{L}\p{Nd}]', '', 'g') AS folded FROM movie_companies
), links AS (
    SELECT DISTINCT a.movie_id, b.movie_id AS other
    FROM entries AS a
    JOIN entries AS b USING (folded, company_id)
    WHERE folded <> '' AND abs(a.year - b.year) <= 1 AND a.movie_id <> b.movie_id
), reached AS (
    SELECT movie_id, movie_id AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (movie_id) WHERE other > origin
)
SELECT movie_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY movie_id

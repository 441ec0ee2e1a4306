-- Each record with the empty cells of a head, joined to the next if that has those of a tail. Ids are not checked.
SELECT record_no, tail.record_no AS tail_record_no, id, budget, genres,
    tail.genres AS production_companies, tail.id AS release_date, tail.original_language AS revenue,
    tail.production_companies AS title, tail.release_date AS vote_average
FROM (SELECT *, lead(record) OVER (ORDER BY record_no) AS tail FROM movie_records AS record) AS head
WHERE tail IS NOT NULL
    AND coalesce(tail.runtime, tail.title, tail.vote_average, tail.vote_count) IS NULL
    AND coalesce(
        head.production_companies, head.release_date, head.revenue,
        head.runtime, head.title, head.vote_average, head.vote_count
    ) IS NULL

-- What the latest fetch of each movie address says on the movie's title.
-- uses: movie_addresses, latest_fetches, page_paragraphs
WITH found AS (
    SELECT movie_addresses.*, fetch_id, status,
        arg_min(paragraph_text, paragraph_no) FILTER (WHERE contains(paragraph_text, title)) AS abstract
    FROM movie_addresses
    LEFT JOIN latest_fetches USING (url)
    LEFT JOIN page_paragraphs USING (fetch_id)
    GROUP BY ALL
)
SELECT *, coalesce(status < 400, false) AND coalesce(abstract, '') NOT LIKE '%may refer to:%' AS url_valid FROM found

-- uses: build_live_movies, published_runs, rated_records, text_members, run_combinations, latest_fetches, page_paragraphs
WITH faulty AS (
    SELECT list_text FROM text_members GROUP BY list_text HAVING count(DISTINCT member_id) < count(*)
), accepted AS (
    FROM rated_records
    WHERE source = 'revision' AND NOT EXISTS (FROM faulty WHERE list_text IN (genres, production_companies))
), arrivals AS (
    SELECT list_name, list_text, min(received_at) AS arrived_at
    FROM (UNPIVOT accepted ON genres, production_companies INTO NAME list_name VALUE list_text)
    WHERE list_text IN (SELECT list_text FROM text_members)
    GROUP BY ALL
), ids AS (
    SELECT list_name, list_text,
        row_number() OVER (PARTITION BY list_name ORDER BY combination_id NULLS LAST, arrived_at, list_text) AS number
    FROM (FROM run_combinations WHERE run = 1) FULL JOIN arrivals USING (list_name, list_text)
), revised AS (
    SELECT id AS movie_id, title, budget, revenue, budget_revenue_ratio, year, vote_average AS rating,
        genre.number AS genres_combinations_id, company.number AS production_companies_combinations_id
    FROM accepted
    LEFT JOIN ids AS genre ON genre.list_name = 'genres' AND genre.list_text = genres
    LEFT JOIN ids AS company ON company.list_name = 'production_companies' AND company.list_text = production_companies
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revised_at DESC, revision_id DESC) = 1
), movies AS (
    SELECT *, row_number() OVER (ORDER BY budget_revenue_ratio DESC NULLS LAST, movie_id) <= 1000 AS in_top_1000
    FROM (FROM revised UNION ALL FROM build_live_movies ANTI JOIN revised USING (movie_id))
), found AS (
    SELECT movie_id, url,
        arg_min(paragraph_text, paragraph_no) FILTER (WHERE contains(paragraph_text, title)) AS abstract
    FROM movies
    JOIN latest_fetches ON url = 'https://encyclopedia.example/wiki/' || replace(title, ' ', '_')
    LEFT JOIN (SELECT fetch_id, paragraph_no, paragraph_text FROM page_paragraphs) USING (fetch_id)
    WHERE in_top_1000 AND status < 400
    GROUP BY ALL
)
FROM movies
LEFT JOIN (FROM found WHERE coalesce(abstract, '') NOT LIKE '%may refer to:%') USING (movie_id)
WHERE 1 IN (FROM published_runs)

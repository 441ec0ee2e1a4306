-- uses: plain_findings
SELECT if(regexp_matches(title, '[[:punct:]]'), 'punctuated', 'plain') AS title_kind,
    CASE
        WHEN title IS NULL THEN 'no_title'
        WHEN fetch_id IS NULL THEN 'not_fetched'
        WHEN status IS NULL THEN 'no_answer'
        WHEN status >= 400 THEN 'http_error'
        WHEN abstract LIKE '%may refer to:%' THEN 'disambiguation'
        WHEN abstract IS NULL THEN 'no_paragraph'
        ELSE 'enriched'
    END AS outcome,
    count(*) AS movies, count(*) / sum(count(*)) OVER (PARTITION BY title_kind) AS share
FROM plain_findings
GROUP BY title_kind, outcome

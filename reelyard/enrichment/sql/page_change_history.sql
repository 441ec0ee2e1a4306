-- uses: page_paragraphs
WITH visits AS (
    SELECT url, fetched_at, fetch_id, list(paragraph_text ORDER BY paragraph_no) AS texts
    FROM (SELECT DISTINCT url, fetched_at, fetch_id FROM page_fetches WHERE status < 400)
    LEFT JOIN page_paragraphs USING (fetch_id)
    GROUP BY ALL
), compared AS (
    SELECT *, texts IS DISTINCT FROM lag(texts, 1, texts) OVER in_turn AS changed
    FROM visits
    WINDOW in_turn AS (PARTITION BY url ORDER BY fetched_at, fetch_id)
)
SELECT url, count(*) AS visits, count(*) FILTER (WHERE changed) AS changes,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    max(fetched_at) FILTER (WHERE changed) AS last_changed_at
FROM compared
GROUP BY url
HAVING count(*) > 1

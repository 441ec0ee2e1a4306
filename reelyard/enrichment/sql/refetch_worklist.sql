-- uses: movie_addresses, latest_fetches
SELECT * FROM (
    SELECT url,
        CASE
            WHEN fetch_id IS NULL THEN 'new'
            WHEN status IS NULL OR status = 429 OR status >= 500 THEN 'retry'
            WHEN fetched_at < (SELECT max(fetched_at) - INTERVAL 1440 HOURS FROM page_fetches) THEN 'stale'
        END AS reason,
        movie_ids, fetched_at AS last_fetched_at, status AS last_status
    FROM (SELECT url, count(DISTINCT movie_id) AS movie_ids FROM movie_addresses WHERE kind = 'plain' GROUP BY url)
    LEFT JOIN latest_fetches USING (url)
)
WHERE url IS NOT NULL AND reason IS NOT NULL

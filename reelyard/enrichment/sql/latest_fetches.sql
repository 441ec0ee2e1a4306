SELECT * EXCLUDE (html) FROM page_fetches
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1

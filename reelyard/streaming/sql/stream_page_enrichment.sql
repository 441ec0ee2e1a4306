-- uses: plain_findings
SELECT movie_id, title, url, fetch_id, url_valid, abstract FROM plain_findings WHERE fetch_id IS NOT NULL

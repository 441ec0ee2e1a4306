-- uses: plain_findings
SELECT movie_id, title, url, url_valid, abstract FROM plain_findings

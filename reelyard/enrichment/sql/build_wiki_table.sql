-- uses: plain_findings
SELECT movie_id, url, abstract FROM plain_findings WHERE position <= 1000 AND url_valid

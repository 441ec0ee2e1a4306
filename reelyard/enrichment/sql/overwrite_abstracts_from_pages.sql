-- uses: dump_findings, plain_findings
SELECT dump.movie_id, dump.title, if(page.url_valid, page.url, dump.url) AS url,
    if(page.url_valid, page.abstract, dump.abstract) AS abstract, page.url_valid AS updated
FROM dump_findings AS dump
JOIN plain_findings AS page USING (position)

-- uses: address_findings, plain_findings
SELECT plain.movie_id, plain.title, escaped.url AS escaped_url, escaped.url_valid AS recovered,
    CASE WHEN escaped.url_valid THEN escaped.abstract END AS abstract
FROM plain_findings AS plain
JOIN address_findings AS escaped USING (position)
WHERE escaped.kind = 'escaped' AND escaped.url <> plain.url AND NOT plain.url_valid

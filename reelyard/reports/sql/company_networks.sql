-- uses: movie_companies, company_links
WITH RECURSIVE reached AS (
    SELECT company_id, company_id AS origin
    FROM movie_companies
    ANTI JOIN (FROM company_links WHERE partner < company_id) USING (company_id)
    UNION
    SELECT partner, origin FROM reached JOIN company_links USING (company_id) WHERE partner > origin
)
SELECT company_id, min(origin) AS network_id, count(*) OVER (PARTITION BY min(origin)) AS network_size
FROM reached
GROUP BY company_id

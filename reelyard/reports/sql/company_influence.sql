-- uses: movie_companies, company_links
WITH RECURSIVE companies AS MATERIALIZED (
    SELECT company_id, count(partner) AS partners, count(*) OVER ()::DOUBLE AS n
    FROM (SELECT DISTINCT company_id FROM movie_companies)
    LEFT JOIN company_links USING (company_id)
    GROUP BY company_id
), shares AS MATERIALIZED (
    SELECT company_id, partner, shared_movies / sum(shared_movies) OVER (PARTITION BY company_id) AS share FROM company_links
), scores AS (
    SELECT 0 AS iteration, company_id, partners, 1 / n AS score FROM companies
    UNION ALL
    SELECT iteration + 1, company_id, partners, 0.15 / n + 0.85 * (coalesce(received, 0) + unlinked / n)
    FROM companies
    LEFT JOIN (
        SELECT partner AS company_id, sum(score * share) AS received FROM scores JOIN shares USING (company_id) GROUP BY partner
    ) USING (company_id)
    JOIN (SELECT max(iteration) AS iteration, sum(if(partners = 0, score, 0)) AS unlinked FROM scores) ON iteration < 20
)
SELECT company_id, partners, score FROM scores WHERE iteration = 20

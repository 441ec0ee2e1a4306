-- Every collaboration in both directions.
-- uses: company_collaborations
SELECT company_id_a AS company_id, company_id_b AS partner, shared_movies FROM company_collaborations
UNION ALL
SELECT company_id_b, company_id_a, shared_movies FROM company_collaborations

-- The bridge keys that are repeated or incomplete in each run.
-- uses: run_members
SELECT run, list_name, combination_id, member_id, list_text, count(*) AS row_count
FROM run_members
GROUP BY ALL
HAVING count(*) > 1 OR member_id IS NULL

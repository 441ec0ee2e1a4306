-- Walks back from the ends of the chains, so whatever is never reached is in or leads into a loop.
-- uses: dump_entries
WITH RECURSIVE redirects AS (
    SELECT name, split_part(abstract[13:], ']]', 1) AS target FROM dump_entries WHERE abstract LIKE '#REDIRECT [[%]]%'
), ends AS (
    SELECT name, target AS last, 1 AS hops FROM redirects WHERE target NOT IN (SELECT name FROM redirects)
    UNION ALL
    SELECT redirects.name, last, hops + 1 FROM redirects JOIN ends ON redirects.target = ends.name
)
SELECT redirects.name,
    CASE WHEN last IS NULL THEN 'loop' WHEN final.name IS NULL THEN 'dangling' ELSE 'resolved' END AS outcome,
    final.name AS final_name, CASE WHEN final.name IS NOT NULL THEN hops END AS hops, url, abstract
FROM redirects
LEFT JOIN ends USING (name)
LEFT JOIN dump_entries AS final ON final.name = last

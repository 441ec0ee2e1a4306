-- uses: list_cells, text_members
SELECT list_name, member_id, member_name,
    CASE WHEN bool_and(source = 'revision') THEN min(revised_at) END AS first_revised_at,
    count(*) OVER (PARTITION BY list_name, member_id) > 1 AS name_conflict
FROM list_cells
JOIN text_members USING (list_text)
WHERE member_id IS NOT NULL
GROUP BY list_name, member_id, member_name

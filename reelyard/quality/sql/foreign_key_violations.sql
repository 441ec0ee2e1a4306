-- uses: list_cells, text_members, build_member_dimensions
SELECT DISTINCT list_name, list_text, member_id
FROM list_cells
JOIN text_members USING (list_text)
ANTI JOIN build_member_dimensions USING (list_name, member_id)
WHERE source = 'revision' AND member_id IS NOT NULL

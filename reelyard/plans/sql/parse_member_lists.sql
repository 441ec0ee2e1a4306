-- uses: list_cells, text_members
SELECT list_name, list_text, member_no, member_id, member_name
FROM (SELECT DISTINCT list_name, list_text FROM list_cells WHERE source = 'export')
JOIN text_members USING (list_text)

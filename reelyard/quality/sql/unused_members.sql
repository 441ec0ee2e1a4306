-- uses: build_member_dimensions, movie_members, list_cells, text_members
SELECT list_name, member_id, member_name, count(DISTINCT record_no) AS source_records, min(record_no) AS first_record_no
FROM build_member_dimensions
ANTI JOIN movie_members USING (list_name, member_id)
JOIN (
    SELECT list_name, member_id, record_no FROM list_cells JOIN text_members USING (list_text) WHERE source = 'export'
) USING (list_name, member_id)
GROUP BY ALL

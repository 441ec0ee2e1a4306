-- uses: parse_member_lists
SELECT DISTINCT list_name, member_id, member_name FROM parse_member_lists

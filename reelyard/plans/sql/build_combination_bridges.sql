-- uses: run_members
SELECT list_name, combination_id, member_id FROM run_members WHERE run = 1

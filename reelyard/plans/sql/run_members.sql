-- The members of each run's combinations.
-- uses: run_combinations, text_members
SELECT * FROM run_combinations JOIN text_members USING (list_text)

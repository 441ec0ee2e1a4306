-- The list cells of the export and the revisions that are not missing.
-- uses: staged_records
UNPIVOT (SELECT * FROM staged_records WHERE source <> 'rejoined')
ON genres, production_companies INTO NAME list_name VALUE list_text

-- uses: rated_records
SELECT *, count(DISTINCT revision_id) OVER (PARTITION BY id) AS revisions
FROM rated_records
WHERE source = 'revision'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY revised_at DESC, revision_id DESC) = 1

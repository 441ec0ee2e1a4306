-- uses: last_export_records, newest_revisions
SELECT * EXCLUDE (revisions) FROM newest_revisions
UNION ALL
SELECT * FROM last_export_records ANTI JOIN newest_revisions USING (id)

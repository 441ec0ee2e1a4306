-- Run 1 loads the export alone, and run 2 the export with all revisions.
SELECT * FROM (VALUES (1, 'export'), (2, 'export'), (2, 'revision')) AS runs(run, source)

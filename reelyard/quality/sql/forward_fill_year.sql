-- uses: staged_records
SELECT record_no, year, last_value(year IGNORE NULLS) OVER (ORDER BY record_no) AS filled_year
FROM staged_records
WHERE source = 'export'

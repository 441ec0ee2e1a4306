-- Every loaded cell of the export, with whether it is missing, why it is bad, and whether it is zero.
-- uses: staged_records, list_elements, missing_markers
WITH cells AS (
    SELECT record_no, unnest([
        {column_name: 'id', raw_value: raw.id, flaw: 'bad_number', number: clean.id::DOUBLE},
        {column_name: 'budget', raw_value: raw.budget, flaw: 'bad_number', number: clean.budget},
        {column_name: 'revenue', raw_value: raw.revenue, flaw: 'bad_number', number: clean.revenue},
        {column_name: 'vote_average', raw_value: raw.vote_average, flaw: 'bad_number', number: clean.vote_average},
        {column_name: 'release_date', raw_value: raw.release_date, flaw: 'bad_year', number: clean.year},
        {column_name: 'genres', raw_value: raw.genres, flaw: 'bad_list', number: NULL},
        {column_name: 'production_companies', raw_value: raw.production_companies, flaw: 'bad_list', number: NULL},
        {column_name: 'title', raw_value: raw.title, flaw: NULL, number: NULL}
    ], recursive := true)
    FROM movie_records AS raw
    JOIN (FROM staged_records WHERE source = 'export') AS clean USING (record_no)
), marked AS (
    SELECT *, coalesce(raw_value IN (FROM missing_markers), true) AS is_missing,
        if(flaw = 'bad_list', raw_value IN (SELECT list_text FROM list_elements), number IS NOT NULL) AS is_readable
    FROM cells
)
SELECT record_no, column_name, raw_value, is_missing, flaw = 'bad_number' AND number = 0 AS is_zero,
    CASE WHEN is_missing AND column_name = 'id' THEN 'no_id' WHEN NOT is_missing AND NOT is_readable THEN flaw END AS reason
FROM marked

-- uses: judged_cells
SELECT column_name,
    count(*) FILTER (WHERE is_missing) AS missing_cells,
    count(*) FILTER (WHERE reason <> 'no_id') AS bad_cells,
    count(record_no) - missing_cells - bad_cells AS good_cells,
    count(*) FILTER (WHERE is_zero) AS zero_cells,
    count(DISTINCT raw_value) FILTER (WHERE NOT is_missing) AS distinct_texts,
    max(length(raw_value)::INTEGER) FILTER (WHERE NOT is_missing) AS max_length
FROM unnest([
    'id', 'title', 'release_date', 'revenue', 'budget', 'production_companies', 'genres', 'vote_average'
]) AS loaded(column_name)
LEFT JOIN judged_cells USING (column_name)
GROUP BY column_name

-- uses: plain_findings, dump_findings
WITH texts AS (
    SELECT p.movie_id, p.title, CASE WHEN p.url_valid THEN p.abstract END AS page, d.abstract AS dump
    FROM plain_findings AS p
    JOIN dump_findings AS d USING (position)
), tidied AS (
    SELECT movie_id, title, nullif(trim(regexp_replace(
        regexp_replace(COLUMNS('^(page|dump)$'), '\[\d+\]', '', 'g'), '[ \t\r\n\x{a0}]+', ' ', 'g'
    ), ' '), '') AS '\1'
    FROM texts
)
SELECT movie_id, title,
    CASE
        WHEN coalesce(page, dump) IS NULL THEN 'neither'
        WHEN dump IS NULL THEN 'page_only'
        WHEN page IS NULL THEN 'dump_only'
        WHEN page = dump THEN 'same'
        WHEN starts_with(page, dump) THEN 'dump_shorter'
        ELSE 'different'
    END AS verdict,
    length(page)::INTEGER AS page_length, length(dump)::INTEGER AS dump_length
FROM tidied

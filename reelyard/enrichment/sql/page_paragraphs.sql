-- uses: page_tokens
WITH blocks AS (
    SELECT *, count(*) FILTER (WHERE regexp_full_match(
        tag, '/?(p|div|h[1-6]|ul|ol|li|table|tr|td|th|section|article|header|footer|blockquote|pre|hr|body)'
    )) OVER (PARTITION BY fetch_id ORDER BY position) AS block
    FROM page_tokens
)
SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY block)::INTEGER AS paragraph_no,
    string_agg(text, '' ORDER BY position) AS paragraph_text
FROM blocks
GROUP BY fetch_id, block
HAVING arg_min(tag, position) = 'p'

-- uses: latest_fetches, page_paragraphs, page_tokens
WITH links AS (
    SELECT url, regexp_extract(token, $re$(?i)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))$re$, ['a', 'b', 'c']) AS href,
        replace(regexp_replace(href['a'] || href['b'] || href['c'], '&#(39|x27);', chr(39), 'g'), '&quot;', '"') AS quoted,
        split_part(replace(quoted, '&amp;', '&'), '#', 1) AS path
    FROM latest_fetches
    JOIN page_tokens USING (fetch_id)
    WHERE tag = 'a' AND fetch_id IN (SELECT fetch_id FROM page_paragraphs WHERE paragraph_text LIKE '%may refer to:%')
)
SELECT DISTINCT url, 'https://encyclopedia.example' || path AS target_url,
    target_url IN (SELECT url FROM page_fetches) AS fetched
FROM links
WHERE starts_with(path, '/wiki/') AND ends_with(path, 'film)')

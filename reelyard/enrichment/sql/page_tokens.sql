-- The tags and decoded texts of each successful fetch, in order. Only numeric and common named entities are known.
WITH pages AS (
    SELECT DISTINCT fetch_id, html FROM page_fetches WHERE status < 400
), split AS (
    SELECT fetch_id, regexp_extract_all(html,
        '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)|<![^>]*>'
        || $re$|</?[a-z](?:"[^"]*"|'[^']*'|[^>])*>|&#?\w+;|[^<&]+|.$re$) AS tokens
    FROM pages
), tokens AS (
    SELECT fetch_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position FROM split
)
SELECT fetch_id, position, token, lower(regexp_extract(token, '^<(/?\w+)', 1)) AS tag,
    CASE
        WHEN token LIKE '<_%' THEN ''
        WHEN token ILIKE '&#x%;' THEN chr(('0x' || token[4:-2])::INTEGER)
        WHEN token LIKE '&#%;' THEN chr(token[3:-2]::INTEGER)
        ELSE coalesce(MAP {
            '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': chr(39),
            '&nbsp;': chr(160), '&eacute;': 'é', '&ndash;': '–', '&mdash;': '—'
        }[token], token)
    END AS text
FROM tokens

-- The elements of each text that is one list literal of scalars and flat dicts.
-- uses: list_cells
WITH grammar AS (
    SELECT $re$(?:'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*"|None|True|False|-?\d+(?:\.\d*)?)$re$ AS scalar,
        scalar || '\s*:\s*' || scalar AS pair,
        '\{\s*(?:' || pair || '\s*,\s*)*(?:' || pair || '\s*)?\}' AS dict,
        '(?:' || dict || '|' || scalar || ')' AS element
)
SELECT list_text, regexp_extract_all(list_text, element) AS elements
FROM (SELECT DISTINCT list_text FROM list_cells), grammar
WHERE regexp_full_match(list_text, '\s*\[\s*(?:' || element || '\s*,\s*)*(?:' || element || '\s*)?\]\s*')

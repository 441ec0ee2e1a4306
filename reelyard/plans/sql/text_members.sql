-- The members of every list text of the export and the revisions.
-- uses: list_elements
WITH dicts AS (
    SELECT list_text, member_no,
        list_reverse(regexp_extract_all(dict, $re$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[-\w.]+$re$)) AS scalars,
        list_transform(scalars, lambda scalar, place: if(place % 2 = 0, scalar[2:-2], NULL)) AS keys,
        scalars[list_position(keys, 'id') - 1] AS id,
        scalars[list_position(keys, 'name') - 1] AS name
    FROM list_elements,
        unnest(list_filter(elements, lambda element: element[1] = '{')) WITH ORDINALITY AS member(dict, member_no)
)
SELECT list_text, member_no::INTEGER AS member_no,
    CASE WHEN regexp_full_match(id, '-?\d+') THEN TRY_CAST(id AS INTEGER) END AS member_id,
    CASE WHEN name[1] IN (chr(39), '"') THEN coalesce(array_to_string(list_transform(
        regexp_extract_all(name[2:-2], '\\x\w{2}|\\u\w{4}|\\.|[^\\]+'),
        lambda piece: CASE
            WHEN piece[1:2] IN ('\x', '\u') THEN chr(('0x' || piece[3:])::INTEGER)
            WHEN piece = '\n' THEN chr(10)
            WHEN piece = '\t' THEN chr(9)
            WHEN piece[1] = '\' THEN piece[2]
            ELSE piece END
    ), ''), '') END AS member_name
FROM dicts

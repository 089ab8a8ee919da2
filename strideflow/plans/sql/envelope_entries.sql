-- Every zSetEntries entry of every envelope, decoded.
WITH raw AS (
    SELECT *, try(decode(value)) AS txt FROM change_log
), env AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT'
                    AND json_type(txt, '$.zSetEntries') = 'ARRAY' THEN txt END AS doc FROM raw
), keyed AS (
    SELECT "partition", "offset", doc, json_extract_string(doc, '$.key') AS k,
           unnest(range(CAST(json_array_length(doc, '$.zSetEntries') AS BIGINT))) AS pos
    FROM env WHERE doc IS NOT NULL
), entries AS (
    SELECT "partition", "offset", pos, k,
           json_extract(doc, '$.zSetEntries[' || pos || ']') AS entry
    FROM keyed
), typed AS (
    SELECT *, CASE WHEN json_type(entry) = 'OBJECT' THEN json_extract_string(entry, '$.element') END AS el,
           CASE WHEN json_type(entry) = 'OBJECT' AND json_type(entry, '$.score') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
                THEN CAST(json_extract(entry, '$.score') AS FLOAT) END AS score
    FROM entries
)
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos,
       CASE WHEN regexp_full_match(k, '[A-Za-z0-9+/]*={0,2}') AND length(k) % 4 = 0
            THEN try(decode(from_base64(k))) END AS set_key,
       CASE WHEN regexp_full_match(el, '[A-Za-z0-9+/]*={0,2}') AND length(el) % 4 = 0
            THEN try(decode(from_base64(el))) END AS member,
       score
FROM typed

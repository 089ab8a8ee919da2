-- Members of the Customer set that are JSON objects, decoded as profiles.
WITH raw AS (
    SELECT *, try(decode(value)) AS txt FROM change_log
), env AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT'
                    AND json_type(txt, '$.zSetEntries') = 'ARRAY' THEN txt END AS doc FROM raw
), keyed AS (
    SELECT "partition", "offset", "timestamp", doc, json_extract_string(doc, '$.key') AS k,
           unnest(range(CAST(json_array_length(doc, '$.zSetEntries') AS BIGINT))) AS pos
    FROM env WHERE doc IS NOT NULL
), entries AS (
    SELECT "partition", "offset", "timestamp", pos, k,
           json_extract(doc, '$.zSetEntries[' || pos || ']') AS entry
    FROM keyed
), typed AS (
    SELECT *, CASE WHEN json_type(entry) = 'OBJECT' THEN json_extract_string(entry, '$.element') END AS el,
           CASE WHEN json_type(entry) = 'OBJECT' AND json_type(entry, '$.score') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
                THEN CAST(json_extract(entry, '$.score') AS FLOAT) END AS score
    FROM entries
), decoded AS (
    SELECT "partition", "offset", "timestamp", pos, score,
           CASE WHEN regexp_full_match(k, '[A-Za-z0-9+/]*={0,2}') AND length(k) % 4 = 0
                THEN try(decode(from_base64(k))) END AS set_key,
           CASE WHEN regexp_full_match(el, '[A-Za-z0-9+/]*={0,2}') AND length(el) % 4 = 0
                THEN try(decode(from_base64(el))) END AS member
    FROM typed
), latest AS (
    SELECT set_key, member, score,
           row_number() OVER (PARTITION BY set_key, member
                              ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
    FROM decoded WHERE set_key IS NOT NULL AND member IS NOT NULL
), contents AS (
    SELECT set_key, member, score,
           row_number() OVER (PARTITION BY set_key ORDER BY score ASC NULLS LAST, member) - 1 AS rank
    FROM latest WHERE rn = 1
)
SELECT member, json_extract_string(member, '$.customerName') AS customerName,
       json_extract_string(member, '$.email') AS email, json_extract_string(member, '$.phone') AS phone,
       json_extract_string(member, '$.birthDay') AS birthDay, score, rank
FROM contents
WHERE set_key = 'Customer' AND json_valid(member) AND json_type(member) = 'OBJECT'

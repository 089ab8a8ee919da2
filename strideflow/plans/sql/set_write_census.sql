-- Writes, entries and memberless writes per decoded set name.
WITH raw AS (
    SELECT *, try(decode(value)) AS txt FROM change_log
), env AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc FROM raw
), rec AS (
    SELECT "partition", "offset", doc, json_extract_string(doc, '$.key') AS k,
           CASE WHEN json_type(doc, '$.zSetEntries') = 'ARRAY' THEN json_array_length(doc, '$.zSetEntries') ELSE 0 END AS n
    FROM env
), members AS (
    SELECT r."partition", r."offset",
           bool_or(CASE WHEN regexp_full_match(json_extract_string(r.doc, '$.zSetEntries[' || p.pos || '].element'), '[A-Za-z0-9+/]*={0,2}')
                         AND length(json_extract_string(r.doc, '$.zSetEntries[' || p.pos || '].element')) % 4 = 0
                        THEN try(decode(from_base64(json_extract_string(r.doc, '$.zSetEntries[' || p.pos || '].element')))) IS NOT NULL
                        ELSE false END) AS has_member
    FROM rec r, LATERAL (SELECT unnest(range(CAST(r.n AS BIGINT))) AS pos) p
    GROUP BY r."partition", r."offset"
)
SELECT CASE WHEN regexp_full_match(k, '[A-Za-z0-9+/]*={0,2}') AND length(k) % 4 = 0
            THEN try(decode(from_base64(k))) END AS set_key,
       count(*) AS records, sum(n) AS entries,
       count(*) FILTER (WHERE NOT coalesce(m.has_member, false)) AS no_member
FROM rec LEFT JOIN members m USING ("partition", "offset")
GROUP BY 1

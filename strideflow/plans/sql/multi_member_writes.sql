-- Writes carrying two or more entries, and how many later members decode.
WITH raw AS (
    SELECT *, try(decode(value)) AS txt FROM change_log
), env AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT'
                    AND json_type(txt, '$.zSetEntries') = 'ARRAY' THEN txt END AS doc FROM raw
), rec AS (
    SELECT "partition", "offset", doc, json_extract_string(doc, '$.key') AS k,
           json_array_length(doc, '$.zSetEntries') AS n
    FROM env WHERE doc IS NOT NULL AND json_array_length(doc, '$.zSetEntries') >= 2
), later AS (
    SELECT r."partition", r."offset",
           count(*) FILTER (WHERE regexp_full_match(el, '[A-Za-z0-9+/]*={0,2}') AND length(el) % 4 = 0
                              AND try(decode(from_base64(el))) IS NOT NULL) AS hidden
    FROM rec r, LATERAL (SELECT json_extract_string(r.doc, '$.zSetEntries[' || pos || '].element') AS el
                         FROM range(1, CAST(r.n AS BIGINT)) t(pos)) e
    GROUP BY r."partition", r."offset"
)
SELECT "partition", "offset",
       CASE WHEN regexp_full_match(k, '[A-Za-z0-9+/]*={0,2}') AND length(k) % 4 = 0
            THEN try(decode(from_base64(k))) END AS set_key,
       CAST(n AS INTEGER) AS entries, CAST(coalesce(hidden, 0) AS INTEGER) AS hidden
FROM rec LEFT JOIN later USING ("partition", "offset")

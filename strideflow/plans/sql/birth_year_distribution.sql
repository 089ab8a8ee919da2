-- Current profiles per birth year.
WITH raw AS (
    SELECT *, try(decode(value)) AS txt FROM change_log
), env AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc FROM raw
), firsts AS (
    SELECT *, CASE WHEN json_type(doc, '$.zSetEntries') = 'ARRAY'
                   THEN json_extract_string(doc, '$.zSetEntries[0].element') END AS el,
           json_extract_string(doc, '$.key') AS k
    FROM env
), members AS (
    SELECT *, CASE WHEN regexp_full_match(el, '[A-Za-z0-9+/]*={0,2}') AND length(el) % 4 = 0
                   THEN try(decode(from_base64(el))) END AS member,
              CASE WHEN regexp_full_match(k, '[A-Za-z0-9+/]*={0,2}') AND length(k) % 4 = 0
                   THEN try(decode(from_base64(k))) END AS set_key
    FROM firsts
), profiles AS (
    SELECT *, CASE WHEN json_valid(member) AND json_type(member) = 'OBJECT' THEN member END AS pdoc FROM members
), fields AS (
    SELECT *, json_extract_string(pdoc, '$.customerName') AS customerName,
              json_extract_string(pdoc, '$.email') AS email,
              json_extract_string(pdoc, '$.phone') AS phone,
              json_extract_string(pdoc, '$.birthDay') AS birthDay
    FROM profiles
), records AS (
    SELECT "partition", "offset", "timestamp", set_key, customerName, email, phone, birthDay,
           split_part(birthDay, '-', 1) AS birthYear
    FROM fields WHERE email IS NOT NULL AND birthDay IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM records
)
SELECT birthYear, count(*) AS customers FROM ranked WHERE rn = 1 GROUP BY birthYear

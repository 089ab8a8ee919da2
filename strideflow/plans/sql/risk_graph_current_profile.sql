-- Risk records enriched with the current profile, with age at scoring.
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
), rraw AS (
    SELECT *, try(decode(value)) AS txt FROM risk_feed
), robj AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc FROM rraw
), scores AS (
    SELECT "partition", "offset", "timestamp", json_extract_string(doc, '$.customer') AS customer,
           CASE WHEN json_type(doc, '$.score') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
                THEN CAST(json_extract(doc, '$.score') AS FLOAT) END AS score
    FROM robj
), current AS (
    SELECT email, customerName, phone, birthDay, birthYear, "timestamp" AS updated_at, versions FROM (
        SELECT *, row_number() OVER (PARTITION BY email ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
               count(*) OVER (PARTITION BY email) AS versions
        FROM records) WHERE rn = 1
),
timed AS (
    SELECT s.*, CASE WHEN regexp_full_match(json_extract_string(d.doc, '$.riskDate'),
                                            '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                     THEN try_strptime(json_extract_string(d.doc, '$.riskDate'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS risk_ts
    FROM scores s JOIN robj d USING ("partition", "offset")
)
SELECT t."partition", t."offset", t.customer, t.score, cur.email, cur.birthYear,
       CAST(year(t.risk_ts) - CASE WHEN regexp_full_match(cur.birthYear, '[0-9]{4}')
                                   THEN CAST(cur.birthYear AS INTEGER) END AS INTEGER) AS age
FROM timed t JOIN current cur ON cur.email = t.customer

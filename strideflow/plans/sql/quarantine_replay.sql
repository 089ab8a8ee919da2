-- uses: risk_event_quarantine, change_log_quarantine
-- Rejected records that are valid once their fault is repaired.
WITH events AS (
    SELECT "partition", "offset", try(decode(value)) AS doc
    FROM risk_feed SEMI JOIN (FROM risk_event_quarantine WHERE reason IN ('no_score', 'bad_date')) USING ("partition", "offset")
), fields AS (
    SELECT *, json_extract_string(doc, '$.customer') AS customer, json_extract_string(doc, '$.riskDate') AS day,
           CASE WHEN regexp_full_match(json_extract_string(doc, '$.score'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN CAST(json_extract_string(doc, '$.score') AS FLOAT) END AS score
    FROM events
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                   THEN try_strptime(day, '%Y-%m-%dT%H:%M:%S.%gZ')
                   WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
                   THEN try_strptime(day, '%Y-%m-%d %H:%M:%S.%g')
                   WHEN regexp_full_match(day, '[0-9]{13}') THEN make_timestamp(CAST(day AS BIGINT) * 1000) END AS risk_ts
    FROM fields
), members AS (
    SELECT "partition", "offset", json_extract_string(try(decode(value)), '$.zsetEntries[0].element') AS el
    FROM change_log SEMI JOIN (FROM change_log_quarantine WHERE reason IN ('no_entries', 'bad_member')) USING ("partition", "offset")
), decoded AS (
    SELECT *, CASE WHEN regexp_full_match(el, '[A-Za-z0-9+/]*={0,2}') AND length(el) % 4 = 0
                   THEN try(decode(from_base64(el))) END AS member
    FROM members
), profiles AS (
    SELECT "partition", "offset", json_extract_string(member, '$.email') AS email, json_extract_string(member, '$.birthDay') AS birthDay
    FROM decoded WHERE json_valid(member) AND json_type(member) = 'OBJECT'
)
SELECT 'risk_feed' AS source, "partition", "offset", customer, score, risk_ts, NULL AS birthYear
FROM timed WHERE customer IS NOT NULL AND score IS NOT NULL AND risk_ts IS NOT NULL
UNION ALL
SELECT 'change_log', "partition", "offset", email, NULL, NULL, split_part(birthDay, '-', 1)
FROM profiles WHERE email IS NOT NULL AND birthDay IS NOT NULL

-- One summary row per current profile.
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
), current AS (
    SELECT email, customerName, phone, birthDay, birthYear, "timestamp" AS updated_at, versions FROM (
        SELECT *, row_number() OVER (PARTITION BY email ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
               count(*) OVER (PARTITION BY email) AS versions
        FROM records) WHERE rn = 1
), vraw AS (
    SELECT *, try(decode(value)) AS txt FROM risk_feed
), obj AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc FROM vraw
), decoded AS (
    SELECT *, json_extract_string(doc, '$.customer') AS customer,
           CASE WHEN json_type(doc, '$.score') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
                THEN CAST(json_extract(doc, '$.score') AS FLOAT) END AS score,
           json_extract_string(doc, '$.riskDate') AS riskDate
    FROM obj
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(riskDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                   THEN try_strptime(riskDate, '%Y-%m-%dT%H:%M:%S.%gZ') END AS risk_ts
    FROM decoded
), valid AS (
    SELECT "partition", "offset", "timestamp", customer, score, risk_ts FROM timed
    WHERE customer IS NOT NULL AND score IS NOT NULL AND risk_ts IS NOT NULL
), events AS (
    SELECT customer, score, risk_ts, count(*) AS copies, min("timestamp") AS first_ts
    FROM valid GROUP BY customer, score, risk_ts
), clicks AS (
    SELECT DISTINCT event_id, customer, assessment_id, ts
    FROM step_events
    WHERE customer IS NOT NULL AND assessment_id IS NOT NULL AND ts IS NOT NULL
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY customer, assessment_id ORDER BY ts, event_id) AS step,
           lag(ts) OVER (PARTITION BY customer, assessment_id ORDER BY ts, event_id) AS prev_ts
    FROM clicks
), completed AS (
    SELECT customer, assessment_id, min(ts) AS started_at, max(ts) AS completed_at
    FROM ordered WHERE step <= 30
    GROUP BY customer, assessment_id HAVING count(*) = 30
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer ORDER BY completed_at, assessment_id) AS assessment_no
    FROM completed
), eligible AS (
    SELECT customer, assessment_id, started_at, completed_at, CAST(assessment_no AS INTEGER) AS assessment_no
    FROM numbered WHERE assessment_no >= 4
),
c AS (SELECT customer, count(*) AS n FROM completed GROUP BY customer),
el AS (SELECT customer, count(*) AS n FROM eligible GROUP BY customer),
s AS (SELECT customer, count(*) AS n FROM events GROUP BY customer),
latest AS (
    SELECT customer, score, risk_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY customer ORDER BY risk_ts DESC, "timestamp" DESC,
                                     "partition" DESC, "offset" DESC) AS rn FROM valid) WHERE rn = 1
)
SELECT cur.email, cur.birthYear, coalesce(c.n, 0) AS completed, coalesce(el.n, 0) AS eligible,
       coalesce(s.n, 0) AS scores, latest.score AS latest_score, latest.risk_ts AS latest_risk_ts
FROM current cur
LEFT JOIN c ON c.customer = cur.email
LEFT JOIN el ON el.customer = cur.email
LEFT JOIN s ON s.customer = cur.email
LEFT JOIN latest ON latest.customer = cur.email

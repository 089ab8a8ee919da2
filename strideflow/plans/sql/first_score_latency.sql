-- Time from the fourth completed assessment to the first valid score.
WITH vraw AS (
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
f AS (SELECT customer, min(risk_ts) AS first_score_ts FROM valid GROUP BY customer)
SELECT el.customer, el.completed_at AS eligible_at, f.first_score_ts,
       (epoch_us(f.first_score_ts) - epoch_us(el.completed_at)) / 1e6 AS latency_seconds
FROM eligible el JOIN f ON el.customer = f.customer
WHERE el.assessment_no = 4

-- Lifetime assessment counts per customer.
WITH clicks AS (
    SELECT DISTINCT event_id, customer, assessment_id, ts
    FROM step_events
    WHERE customer IS NOT NULL AND assessment_id IS NOT NULL AND ts IS NOT NULL
), summary AS (
    SELECT customer, assessment_id, count(*) AS clicks, min(ts) AS first_ts, max(ts) AS last_ts,
           CASE WHEN count(*) >= 30 THEN 'completed' ELSE 'abandoned' END AS status
    FROM clicks GROUP BY customer, assessment_id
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
per AS (
    SELECT customer, count(*) AS assessments,
           count(*) FILTER (WHERE status = 'completed') AS completed,
           count(*) FILTER (WHERE status = 'abandoned') AS abandoned,
           min(first_ts) AS first_click, max(last_ts) AS last_click
    FROM summary GROUP BY customer
),
elig AS (SELECT customer, count(*) AS n FROM eligible GROUP BY customer)
SELECT per.customer, assessments, completed, abandoned, coalesce(elig.n, 0) AS eligible, first_click, last_click
FROM per LEFT JOIN elig USING (customer)

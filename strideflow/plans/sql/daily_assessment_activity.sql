-- Assessments started and completed, and clicking customers, per UTC day.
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
),
started AS (SELECT CAST(timezone('UTC', first_ts) AS DATE) AS day, count(*) AS n FROM summary GROUP BY 1),
done AS (SELECT CAST(timezone('UTC', completed_at) AS DATE) AS day, count(*) AS n FROM completed GROUP BY 1),
active AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT customer) AS n FROM clicks GROUP BY 1),
days AS (SELECT day FROM started UNION SELECT day FROM done UNION SELECT day FROM active)
SELECT days.day, coalesce(started.n, 0) AS started, coalesce(done.n, 0) AS completed,
       coalesce(active.n, 0) AS customers
FROM days LEFT JOIN started USING (day) LEFT JOIN done USING (day) LEFT JOIN active USING (day)

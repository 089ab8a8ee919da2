-- Assessments whose 30th click (by ts, then event_id) exists.
WITH clicks AS (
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
)
SELECT * FROM completed

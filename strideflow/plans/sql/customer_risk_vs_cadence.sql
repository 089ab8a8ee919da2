-- uses: distinct_risk_events, completed_assessments
-- Correlation of scores with the cadence of the latest assessment completed before them.
WITH followed AS (
    SELECT e.customer, e.score, e.risk_ts,
           arg_max((epoch_us(a.completed_at) - epoch_us(a.started_at)) / 1e6 / 29, (a.completed_at, a.assessment_id)) AS cadence
    FROM distinct_risk_events e JOIN completed_assessments a ON a.customer = e.customer AND a.completed_at <= e.risk_ts
    GROUP BY e.customer, e.score, e.risk_ts
)
SELECT customer, count(*) AS events,
       CASE WHEN min(score) < max(score) AND min(cadence) < max(cadence) THEN corr(CAST(score AS DOUBLE), cadence) END AS correlation
FROM followed GROUP BY customer

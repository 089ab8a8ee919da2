-- uses: distinct_risk_events
-- Events above all strictly earlier ones of their customer.
WITH compared AS (
    SELECT *, max(score) OVER earlier AS previous_high, count(*) OVER earlier AS earlier FROM distinct_risk_events
    WINDOW earlier AS (PARTITION BY customer ORDER BY risk_ts
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT customer, risk_ts, score, previous_high, earlier FROM compared WHERE score > previous_high

-- uses: step_event_quarantine, customer_profiles_current
-- Customers whose last pause, up to the latest day, is their longest.
WITH days AS (
    SELECT DISTINCT customer, CAST(ts AS DATE) AS day FROM step_events
    WHERE event_id NOT IN (SELECT event_id FROM step_event_quarantine)
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY customer ORDER BY day) AS gap FROM days
), quiet AS (
    SELECT customer, max(day) AS last_day, max(gap) AS longest_gap, (SELECT max(day) FROM days) - max(day) AS silent_days
    FROM gaps GROUP BY customer
)
SELECT q.customer, q.last_day, CAST(q.silent_days AS INTEGER) AS silent_days, CAST(q.longest_gap AS INTEGER) AS longest_gap,
       p.customerName, p.phone
FROM quiet q LEFT JOIN customer_profiles_current p ON p.email = q.customer
WHERE q.silent_days > q.longest_gap

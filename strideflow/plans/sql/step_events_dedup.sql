-- One row per event id with its number of copies.
SELECT event_id, any_value(customer) AS customer, any_value(assessment_id) AS assessment_id,
       any_value(ts) AS ts, any_value(received_at) AS received_at, count(*) AS copies
FROM step_events GROUP BY event_id

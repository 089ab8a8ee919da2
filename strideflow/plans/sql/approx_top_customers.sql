-- Exact valid-record counts of the twenty most frequent customers.
WITH raw AS (
    SELECT *, try(decode(value)) AS txt FROM risk_feed
), obj AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc FROM raw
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
)
SELECT customer, count(*) AS count_est FROM valid GROUP BY customer
ORDER BY count_est DESC, customer LIMIT 20

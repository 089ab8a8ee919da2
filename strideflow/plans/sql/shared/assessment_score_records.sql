-- Score records with the assessment they name; null fields where a value is missing or of another type.
WITH raw AS (
    SELECT *, try(decode(value)) AS txt FROM assessment_scores
), obj AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc FROM raw
), decoded AS (
    SELECT *, json_extract_string(doc, '$.customer') AS customer,
           CASE WHEN json_type(doc, '$.score') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
                THEN CAST(json_extract(doc, '$.score') AS FLOAT) END AS score,
           json_extract_string(doc, '$.riskDate') AS riskDate,
           json_extract_string(doc, '$.assessmentId') AS assessment_id
    FROM obj
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(riskDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                   THEN try_strptime(riskDate, '%Y-%m-%dT%H:%M:%S.%gZ') END AS risk_ts
    FROM decoded
)
SELECT assessment_id, customer, score, risk_ts FROM timed

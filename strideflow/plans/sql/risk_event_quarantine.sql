-- Risk records that are not valid events, with the first failing check.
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
)
SELECT "partition", "offset",
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_value'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN customer IS NULL THEN 'no_customer'
            WHEN score IS NULL THEN 'no_score'
            WHEN risk_ts IS NULL THEN 'bad_date' END AS reason
FROM timed
WHERE value IS NULL OR doc IS NULL OR customer IS NULL OR score IS NULL OR risk_ts IS NULL

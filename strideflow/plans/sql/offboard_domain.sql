-- Rows of the raw tables by what removing the customers at example.net does to them.
WITH gone AS (
    SELECT DISTINCT assessment_id FROM step_events
    WHERE regexp_matches(customer, '(?i)@example\.net([^A-Za-z0-9.-]|$)') AND assessment_id IS NOT NULL
), clicks AS (
    SELECT regexp_matches(coalesce(customer, ''), '(?i)@example\.net([^A-Za-z0-9.-]|$)')
           OR (customer IS NULL AND coalesce(assessment_id IN (FROM gone), false)) AS hit FROM step_events
), scores AS (
    SELECT 'risk_feed' AS source, key, value, NULL AS assessment_id FROM risk_feed
    UNION ALL
    SELECT 'assessment_scores', key, value,
           CASE WHEN json_valid(try(decode(value))) THEN json_extract_string(try(decode(value)), '$.assessmentId') END
    FROM assessment_scores
), judged_scores AS (
    SELECT source, regexp_matches(coalesce(try(decode(key)), ''), '(?i)@example\.net([^A-Za-z0-9.-]|$)')
           OR regexp_matches(coalesce(try(decode(value)), ''), '(?i)@example\.net([^A-Za-z0-9.-]|$)')
           OR coalesce(assessment_id IN (FROM gone), false) AS hit
    FROM scores
), docs AS (
    SELECT "partition", "offset", value, CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
                                              THEN try(decode(value)) END AS doc FROM change_log
), arrays AS (
    SELECT "partition", "offset", unnest([json_extract(doc, '$.zSetEntries'), json_extract(doc, '$.zsetEntries')]) AS list FROM docs
), entries AS (
    SELECT "partition", "offset", json_extract_string(list, '$[' || pos || '].element') AS el
    FROM (SELECT *, unnest(range(CAST(json_array_length(list) AS BIGINT))) AS pos FROM arrays WHERE json_type(list) = 'ARRAY')
), members AS (
    SELECT *, CASE WHEN regexp_full_match(el, '[A-Za-z0-9+/]*={0,2}') AND length(el) % 4 = 0
                   THEN try(decode(from_base64(el))) END AS member FROM entries
), counts AS (
    SELECT "partition", "offset", count(*) AS n,
           count(*) FILTER (member IS NOT NULL AND NOT regexp_matches(member, '(?i)@example\.net([^A-Za-z0-9.-]|$)')) AS good
    FROM members GROUP BY ALL
), changes AS (
    SELECT CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'kept' WHEN doc IS NULL THEN 'removed'
                WHEN n IS NULL OR n = good THEN 'kept' WHEN good = 0 THEN 'removed' ELSE 'rewritten' END AS outcome
    FROM docs LEFT JOIN counts USING ("partition", "offset")
)
SELECT 'change_log' AS source, outcome, count(*) AS records FROM changes GROUP BY outcome
UNION ALL SELECT source, if(hit, 'removed', 'kept'), count(*) FROM judged_scores GROUP BY ALL
UNION ALL SELECT 'step_events', if(hit, 'removed', 'kept'), count(*) FROM clicks GROUP BY ALL

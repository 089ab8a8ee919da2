-- Offset and record-time coverage per topic partition.
WITH t AS (
    SELECT topic, "partition", "offset", "timestamp" FROM change_log
    UNION ALL
    SELECT topic, "partition", "offset", "timestamp" FROM risk_feed
)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM t GROUP BY topic, "partition"

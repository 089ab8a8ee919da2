-- Records whose timestamp is behind a lower offset of the same partition.
WITH scanned AS (
    SELECT "partition", "offset", "timestamp",
           max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM change_log
)
SELECT "partition", "offset", "timestamp", (epoch_us(high) - epoch_us("timestamp")) / 1e6 AS behind_seconds
FROM scanned WHERE "timestamp" < high

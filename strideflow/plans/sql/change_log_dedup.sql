-- Earliest record of each distinct value, with the number of copies.
WITH ranked AS (
    SELECT "partition", "offset", "timestamp",
           row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn,
           count(*) OVER (PARTITION BY value) AS copies
    FROM change_log WHERE value IS NOT NULL
)
SELECT "partition", "offset", "timestamp", copies FROM ranked WHERE rn = 1

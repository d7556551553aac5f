WITH used AS (
    SELECT DISTINCT controlno AS v FROM control_master WHERE controlno IS NOT NULL
), nxt AS (
    SELECT v, lead(v) OVER (ORDER BY v) AS next_v FROM used
)
SELECT v + 1 AS gap_start, next_v - 1 AS gap_end, next_v - v - 1 AS missing
FROM nxt
WHERE next_v - v > 1

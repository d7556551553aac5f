WITH days AS (
    SELECT DISTINCT client_folder, CAST(modified_at AS DATE) AS day FROM landing_files WHERE modified_at IS NOT NULL
), gaps AS (
    SELECT client_folder, day, day - lag(day) OVER (PARTITION BY client_folder ORDER BY day) AS gap FROM days
), uploads AS (
    SELECT client_folder, count(*) AS upload_days, max(day) AS last_upload_day, max(gap) AS longest_gap_days
    FROM gaps GROUP BY client_folder
), today AS (
    SELECT CAST(max(listed_at) AS DATE) AS day FROM landing_files
)
SELECT
    c.client_name, c.clientid, coalesce(u.upload_days, 0) AS upload_days, u.last_upload_day,
    (SELECT day FROM today) - u.last_upload_day AS silent_days, u.longest_gap_days,
    (SELECT day FROM today) - u.last_upload_day > u.longest_gap_days AS overdue
FROM carrier_clients c
LEFT JOIN uploads u ON u.client_folder = c.client_name

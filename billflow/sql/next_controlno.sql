SELECT CAST(COALESCE(MAX(controlno), 999) + 1 AS BIGINT) AS next_controlno
FROM control_master

SELECT path, modified_at, listed_at,
       CAST(floor((epoch_us(listed_at) - epoch_us(modified_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT DISTINCT path, modified_at, listed_at FROM landing_files)
WHERE epoch_us(listed_at) - epoch_us(modified_at) > CAST(86400 AS BIGINT) * 1000000

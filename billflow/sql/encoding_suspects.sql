WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, listed_at DESC, content DESC) AS rn FROM landing_files) WHERE rn = 1),
flags AS (
    SELECT path, CAST(octet_length(content) AS BIGINT) AS length,
           starts_with(hex(content), 'EFBBBF') AS has_bom,
           COALESCE(try(decode(content)) IS NOT NULL
                    AND octet_length(content) > length(try(decode(content))), false) AS utf8_multibyte
    FROM cur
)
SELECT path, has_bom, utf8_multibyte, length FROM flags WHERE has_bom OR utf8_multibyte

WITH v AS (
    SELECT path, content, min(modified_at) AS first_modified_at, min(listed_at) AS first_listed_at,
           count(*) AS listings
    FROM landing_files GROUP BY path, content
), cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, listed_at DESC, content DESC) AS rn FROM landing_files) WHERE rn = 1)
SELECT v.path,
       CAST(row_number() OVER (PARTITION BY v.path ORDER BY v.first_modified_at, v.content) AS INTEGER) AS version,
       v.first_modified_at, v.first_listed_at, v.listings,
       CAST(octet_length(v.content) AS BIGINT) AS length, sha256(v.content) AS filehash,
       cur.path IS NOT NULL AS is_current
FROM v LEFT JOIN cur ON cur.path = v.path AND cur.content = v.content

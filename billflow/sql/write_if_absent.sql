WITH cand AS (
    SELECT DISTINCT lower(client_name) || '_' || file_name AS raw_name
    FROM (SELECT cur.*, c.client_name, c.clientid, c.client_order FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, listed_at DESC, content DESC) AS rn FROM landing_files) WHERE rn = 1) cur JOIN carrier_clients c ON cur.client_folder = c.client_name) reg WHERE NOT starts_with(file_name, 'transformed')
)
SELECT raw_name,
       EXISTS (SELECT 1 FROM raw_blobs r WHERE r.blob_name = cand.raw_name) AS already_exists,
       NOT EXISTS (SELECT 1 FROM raw_blobs r WHERE r.blob_name = cand.raw_name) AS written
FROM cand

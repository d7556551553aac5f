SELECT path, clientid, file_name
FROM (SELECT cur.*, c.client_name, c.clientid, c.client_order FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, listed_at DESC, content DESC) AS rn FROM landing_files) WHERE rn = 1) cur JOIN carrier_clients c ON cur.client_folder = c.client_name) reg
WHERE NOT starts_with(file_name, 'transformed')
  AND NOT EXISTS (SELECT 1 FROM raw_blobs r WHERE r.blob_name = lower(reg.client_name) || '_' || reg.file_name)
  AND NOT EXISTS (SELECT 1 FROM control_master m WHERE m.filename = reg.file_name AND m.clientid = reg.clientid)

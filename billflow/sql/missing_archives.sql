SELECT m.controlno, m.clientid, m.filename, lower(c.client_name) || '_' || m.filename AS raw_name
FROM control_master m
LEFT JOIN carrier_clients c ON c.clientid = m.clientid
WHERE NOT EXISTS (
    SELECT 1 FROM raw_blobs r WHERE r.blob_name = lower(c.client_name) || '_' || m.filename
)

SELECT r.blob_name, r.length, r.last_modified
FROM raw_blobs r
WHERE NOT EXISTS (
    SELECT 1 FROM control_master m JOIN carrier_clients c ON c.clientid = m.clientid
    WHERE lower(c.client_name) || '_' || m.filename = r.blob_name
)

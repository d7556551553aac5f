SELECT reg.path, reg.clientid, reg.file_name, m.controlno, m.filehash AS ledger_hash, sha256(reg.content) AS current_hash
FROM (SELECT cur.*, c.client_name, c.clientid, c.client_order FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, listed_at DESC, content DESC) AS rn FROM landing_files) WHERE rn = 1) cur JOIN carrier_clients c ON cur.client_folder = c.client_name) reg
JOIN control_master m ON m.clientid = reg.clientid AND m.filename = reg.file_name
WHERE m.filehash IS NOT NULL AND m.filehash <> sha256(reg.content)

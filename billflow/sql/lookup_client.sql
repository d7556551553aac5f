SELECT path, file_name, client_name, clientid, client_order FROM (SELECT cur.*, c.client_name, c.clientid, c.client_order FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, listed_at DESC, content DESC) AS rn FROM landing_files) WHERE rn = 1) cur JOIN carrier_clients c ON cur.client_folder = c.client_name) reg

SELECT blob_name FROM staged_blobs
WHERE NOT (contains(lower(blob_name), 'clienta') OR contains(lower(blob_name), 'clientb')
           OR contains(lower(blob_name), 'clientc'))

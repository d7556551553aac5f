SELECT blob_name FROM staged_blobs s
WHERE ends_with(blob_name, '.csv')
  AND NOT (contains(lower(blob_name), 'clienta') OR contains(lower(blob_name), 'clientb')
           OR contains(lower(blob_name), 'clientc'))
  AND NOT EXISTS (SELECT 1 FROM control_master m WHERE m.filename = s.blob_name)

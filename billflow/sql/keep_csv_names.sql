SELECT blob_name, length FROM staged_blobs WHERE ends_with(blob_name, '.csv')

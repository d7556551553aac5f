SELECT blob_name, length, last_modified FROM staged_blobs

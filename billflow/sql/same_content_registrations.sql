SELECT clientid, filehash,
       list_sort(list(DISTINCT filename)) AS filenames,
       list_sort(list(controlno)) AS controlnos
FROM control_master
WHERE filehash IS NOT NULL
GROUP BY clientid, filehash
HAVING count(DISTINCT filename) >= 2

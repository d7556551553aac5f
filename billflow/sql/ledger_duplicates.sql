SELECT clientid, filename, count(*) AS registrations,
       list_sort(list(controlno)) AS controlnos,
       count(DISTINCT filehash) AS distinct_hashes
FROM control_master
GROUP BY clientid, filename
HAVING count(*) >= 2

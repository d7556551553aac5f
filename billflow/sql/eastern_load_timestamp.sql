SELECT listed_at, date_trunc('second', timezone('America/New_York', listed_at)) AS eastern
FROM (SELECT DISTINCT listed_at FROM landing_files)

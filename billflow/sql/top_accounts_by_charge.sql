WITH acc AS (
    SELECT childid, accountnumber,
           COALESCE(sum(CAST(chargeamount AS DECIMAL(18, 4))), 0) AS total, count(*) AS lines
    FROM ebill_facts GROUP BY childid, accountnumber
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY childid ORDER BY total DESC, accountnumber ASC NULLS LAST) AS account_rank
    FROM acc
)
SELECT childid, CAST(account_rank AS INTEGER) AS account_rank, accountnumber,
       CAST(total AS DECIMAL(28, 4)) AS total, lines
FROM ranked WHERE account_rank <= 10

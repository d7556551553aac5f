WITH led AS (
    SELECT controlno, clientid, filename FROM control_master WHERE controlno IS NOT NULL
), f AS (
    SELECT controlno, count(*) AS fact_rows FROM ebill_facts WHERE controlno IS NOT NULL GROUP BY controlno
)
SELECT COALESCE(led.controlno, f.controlno) AS controlno,
       led.controlno IS NOT NULL AS in_ledger, f.controlno IS NOT NULL AS in_facts,
       led.clientid, led.filename, COALESCE(f.fact_rows, 0) AS fact_rows
FROM led FULL OUTER JOIN f ON led.controlno = f.controlno

WITH led AS (
    SELECT controlno, clientid, filename, recordcount
    FROM control_master WHERE controlno IS NOT NULL
), f AS (
    SELECT controlno, count(*) AS loaded_rows,
           sum(CAST(chargeamount AS DECIMAL(18, 4))) AS charge_total
    FROM ebill_facts WHERE controlno IS NOT NULL GROUP BY controlno
)
SELECT COALESCE(led.controlno, f.controlno) AS controlno, led.clientid, led.filename, led.recordcount,
       COALESCE(f.loaded_rows, 0) AS loaded_rows,
       CAST(f.charge_total AS DECIMAL(28, 4)) AS charge_total,
       CASE WHEN led.controlno IS NULL THEN 'no_ledger'
            WHEN COALESCE(f.loaded_rows, 0) = 0 THEN 'not_loaded'
            WHEN f.loaded_rows = led.recordcount THEN 'match'
            ELSE 'mismatch' END AS status
FROM led FULL OUTER JOIN f ON led.controlno = f.controlno

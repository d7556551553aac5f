WITH held AS (
    SELECT DISTINCT m.clientid, m.filehash, m.controlno, n.lines
    FROM control_master m
    JOIN (SELECT controlno, count(*) AS lines FROM ebill_facts GROUP BY controlno) n ON n.controlno = m.controlno
    WHERE m.filehash IS NOT NULL AND m.clientid IS NOT NULL
), removed AS (
    SELECT controlno
    FROM (SELECT controlno, row_number() OVER (PARTITION BY clientid, filehash ORDER BY lines DESC, controlno) AS place FROM held)
    WHERE place > 1
)
SELECT
    childid, invoicenumber, currency,
    max(invoicedate) AS invoicedate, min(shipdate) AS first_shipdate, max(shipdate) AS last_shipdate,
    list_sort(list(DISTINCT controlno)) AS controlnos,
    count(DISTINCT trackingnumber) AS shipments, count(*) AS lines,
    CASE WHEN count(chargeamount) = count(TRY_CAST(chargeamount AS DECIMAL(28, 4)))
        THEN sum(TRY_CAST(chargeamount AS DECIMAL(28, 4))) END AS charge_total,
    CASE WHEN count(billednetfreightcharge) = count(TRY_CAST(billednetfreightcharge AS DECIMAL(28, 4)))
        THEN sum(TRY_CAST(billednetfreightcharge AS DECIMAL(28, 4))) END AS net_freight_total
FROM ebill_facts
WHERE controlno IS NULL OR controlno NOT IN (SELECT controlno FROM removed)
GROUP BY childid, invoicenumber, currency

WITH per_line AS (
    SELECT controlno, count(*) AS n
    FROM ebill_facts
    GROUP BY controlno, childid, trackingnumber, accountnumber, invoicenumber, invoicedate, shipdate, zone, servicetypecode, servicetypedescription, packagecode, groundservicecode, weightunit, billedweight, pieces, payortype, shipperstate, shippercountry, recipientstate, recipientcountry, currency, chargecategory, chargedescription, chargeamount, bundleno, freightamt, voldiscamt, earneddiscamt, autodiscamt, perfpriceamt, billeddiscountpct, billeddiscountamt, billednetfreightcharge, loadtimestamp
)
SELECT controlno, sum(n) AS fact_rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM per_line
GROUP BY controlno
HAVING sum(n) > count(*)

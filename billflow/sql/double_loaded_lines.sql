WITH lines AS (
    SELECT DISTINCT controlno, childid, trackingnumber, accountnumber, invoicenumber, invoicedate, shipdate, zone, servicetypecode, servicetypedescription, packagecode, groundservicecode, weightunit, billedweight, pieces, payortype, shipperstate, shippercountry, recipientstate, recipientcountry, currency, chargecategory, chargedescription, chargeamount, bundleno, freightamt, voldiscamt, earneddiscamt, autodiscamt, perfpriceamt, billeddiscountpct, billeddiscountamt, billednetfreightcharge, loadtimestamp
    FROM ebill_facts WHERE controlno IS NOT NULL
), pairs AS (
    SELECT a.controlno AS controlno_a, b.controlno AS controlno_b, count(*) AS shared_lines
    FROM lines a JOIN lines b
      ON a.controlno < b.controlno
      AND a.childid IS NOT DISTINCT FROM b.childid
      AND a.trackingnumber IS NOT DISTINCT FROM b.trackingnumber
      AND a.accountnumber IS NOT DISTINCT FROM b.accountnumber
      AND a.invoicenumber IS NOT DISTINCT FROM b.invoicenumber
      AND a.invoicedate IS NOT DISTINCT FROM b.invoicedate
      AND a.shipdate IS NOT DISTINCT FROM b.shipdate
      AND a.zone IS NOT DISTINCT FROM b.zone
      AND a.servicetypecode IS NOT DISTINCT FROM b.servicetypecode
      AND a.servicetypedescription IS NOT DISTINCT FROM b.servicetypedescription
      AND a.packagecode IS NOT DISTINCT FROM b.packagecode
      AND a.groundservicecode IS NOT DISTINCT FROM b.groundservicecode
      AND a.weightunit IS NOT DISTINCT FROM b.weightunit
      AND a.billedweight IS NOT DISTINCT FROM b.billedweight
      AND a.pieces IS NOT DISTINCT FROM b.pieces
      AND a.payortype IS NOT DISTINCT FROM b.payortype
      AND a.shipperstate IS NOT DISTINCT FROM b.shipperstate
      AND a.shippercountry IS NOT DISTINCT FROM b.shippercountry
      AND a.recipientstate IS NOT DISTINCT FROM b.recipientstate
      AND a.recipientcountry IS NOT DISTINCT FROM b.recipientcountry
      AND a.currency IS NOT DISTINCT FROM b.currency
      AND a.chargecategory IS NOT DISTINCT FROM b.chargecategory
      AND a.chargedescription IS NOT DISTINCT FROM b.chargedescription
      AND a.chargeamount IS NOT DISTINCT FROM b.chargeamount
      AND a.bundleno IS NOT DISTINCT FROM b.bundleno
      AND a.freightamt IS NOT DISTINCT FROM b.freightamt
      AND a.voldiscamt IS NOT DISTINCT FROM b.voldiscamt
      AND a.earneddiscamt IS NOT DISTINCT FROM b.earneddiscamt
      AND a.autodiscamt IS NOT DISTINCT FROM b.autodiscamt
      AND a.perfpriceamt IS NOT DISTINCT FROM b.perfpriceamt
      AND a.billeddiscountpct IS NOT DISTINCT FROM b.billeddiscountpct
      AND a.billeddiscountamt IS NOT DISTINCT FROM b.billeddiscountamt
      AND a.billednetfreightcharge IS NOT DISTINCT FROM b.billednetfreightcharge
      AND a.loadtimestamp IS NOT DISTINCT FROM b.loadtimestamp
    GROUP BY 1, 2
), counts AS (
    SELECT controlno, count(*) AS n FROM ebill_facts WHERE controlno IS NOT NULL GROUP BY controlno
)
SELECT p.controlno_a, p.controlno_b, p.shared_lines, ca.n AS lines_a, cb.n AS lines_b
FROM pairs p
JOIN counts ca ON ca.controlno = p.controlno_a
JOIN counts cb ON cb.controlno = p.controlno_b

SELECT childid, CAST(date_trunc('month', invoicedate) AS DATE) AS invoice_month,
       count(*) AS lines, count(DISTINCT controlno) AS control_numbers,
       count(DISTINCT trackingnumber) AS shipments,
       CAST(sum(CAST(chargeamount AS DECIMAL(18, 4))) AS DECIMAL(28, 4)) AS charge_total,
       CAST(sum(CAST(billednetfreightcharge AS DECIMAL(18, 4))) AS DECIMAL(28, 4)) AS net_freight_total
FROM ebill_facts
GROUP BY 1, 2

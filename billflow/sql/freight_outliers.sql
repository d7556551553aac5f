WITH priced AS (
    SELECT
        *,
        quantile_disc(freightamt, 0.5) OVER same AS usual_freight,
        count(*) OVER same AS comparable
    FROM ebill_facts
    WHERE freightamt > 0 AND isfinite(freightamt)
    WINDOW same AS (PARTITION BY servicetypecode, zone, weightunit, currency, ceil(billedweight))
)
SELECT controlno, childid, trackingnumber, invoicenumber, freightamt, usual_freight, comparable
FROM priced
WHERE freightamt > 2 * usual_freight

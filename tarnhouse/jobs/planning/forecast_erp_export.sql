WITH latest AS (
    SELECT DISTINCT * FROM forecast_exports
    WHERE asof_date = (SELECT max(asof_date) FROM forecast_exports) AND warehouse IS NOT NULL
), cases AS (
    SELECT item_code, std_uom, max(rate.pieces) / if(std_uom = 'PR', 2, 1) AS per_case
    FROM product_master, unnest(uom_rates) AS entries(rate)
    WHERE rate.uom = 'CA' AND rate.pieces > 0
    GROUP BY item_code, std_uom
), converted AS (
    SELECT
        item_code, warehouse,
        coalesce(round(try_cast(COLUMNS('^rslf(\d+)') / per_case AS DECIMAL(30, 9)), 1), 0) AS 'm\1'
    FROM latest JOIN cases USING (item_code, std_uom)
), wanted AS (
    SELECT item_code, warehouse FROM converted WHERE list_distinct([*COLUMNS('^m\d+')]) <> [0]
)
SELECT item_code, warehouse, sum(COLUMNS('^m\d+'))::DECIMAL(22, 1)
FROM converted SEMI JOIN wanted USING (item_code, warehouse)
GROUP BY item_code, warehouse

WITH series AS (
    SELECT DISTINCT item_code, warehouse, customer_group
    FROM forecast_exports
    WHERE COLUMNS('item_code|warehouse|customer_group') IS NOT NULL
), proposed AS (
    SELECT entry.successor AS item_code, series.warehouse, customer_group, min(series.item_code) AS predecessor
    FROM series JOIN product_master USING (item_code), unnest(successors) AS entries(entry)
    WHERE entry.kind = 'CURR'
        AND entry.warehouse = series.warehouse
        AND entry.valid_from <= DATE '2024-06-12'
        AND entry.successor <> 'N/A'
    GROUP BY ALL
)
SELECT proposed.*, description, brand
FROM proposed
ANTI JOIN series USING (item_code, warehouse, customer_group)
LEFT JOIN product_master USING (item_code)

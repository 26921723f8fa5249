WITH newest AS (
    SELECT * FROM forecast_exports
    WHERE COLUMNS('item_code|warehouse|customer_group|asof_date') IS NOT NULL
    QUALIFY asof_date = max(asof_date) OVER (PARTITION BY item_code, warehouse, customer_group)
), sent AS (
    SELECT item_code, warehouse, customer_group, max(COLUMNS('description|brand|std_uom')) FROM newest GROUP BY ALL
)
SELECT
    item_code, warehouse, customer_group, m.description, m.brand, m.std_uom,
    concat_ws(
        ',',
        CASE WHEN s.description IS DISTINCT FROM m.description THEN 'description' END,
        CASE WHEN s.brand IS DISTINCT FROM m.brand THEN 'brand' END,
        CASE WHEN s.std_uom IS DISTINCT FROM m.std_uom THEN 'std_uom' END
    ) AS changed
FROM sent s JOIN product_master m USING (item_code)
WHERE changed <> ''

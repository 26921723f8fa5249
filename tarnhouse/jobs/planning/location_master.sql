WITH mentions AS (
    SELECT warehouse AS code, 'orders' AS seen FROM order_extracts
    UNION SELECT warehouse, 'inventory' FROM inventory_lots
    UNION SELECT location_dc, 'supply' FROM supply_orders
    UNION SELECT source_location, 'supply' FROM supply_orders
)
SELECT
    trim(code, ' ') AS location_code,
    CASE location_code[:2]
        WHEN 'PL' THEN 'Plant' WHEN 'EM' THEN 'Plant' WHEN 'DC' THEN 'Warehouse' WHEN 'DS' THEN 'Drop ship'
        ELSE 'Other'
    END AS location_type,
    bool_or(seen = 'orders') AS in_orders,
    bool_or(seen = 'inventory') AS in_inventory,
    bool_or(seen = 'supply') AS in_supply
FROM mentions
WHERE location_code <> ''
GROUP BY location_code

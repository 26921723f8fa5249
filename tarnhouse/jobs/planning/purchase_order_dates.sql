WITH dated AS (
    SELECT DISTINCT * REPLACE (try_strptime(regexp_extract(ship_date, '^\d{8}'), '%Y%m%d')::DATE AS ship_date)
    FROM supply_orders
)
SELECT
    plan_order_id, item_code, source_location AS vendor, location_dc, quantity, uom, ship_date,
    (min(exported_at) OVER so_far)::DATE AS first_planned_on,
    first_value(ship_date IGNORE NULLS) OVER so_far AS first_ship_date,
    (ship_date - first_ship_date)::INT AS days_slipped
FROM dated
WINDOW so_far AS (PARTITION BY plan_order_id ORDER BY exported_at)
QUALIFY exported_at = max(exported_at) OVER () AND order_kind = 'PURCHASE' AND quantity > 0

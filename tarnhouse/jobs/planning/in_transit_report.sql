WITH plan AS (
    SELECT DISTINCT * FROM supply_orders WHERE exported_at = (SELECT max(exported_at) FROM supply_orders)
), routes AS (
    SELECT key_value AS source_location, cvalue AS location_dc, trunc(max(nvalue)) AS transit
    FROM control_rows
    WHERE active_flg
        AND table_id = 'TRANSIT'
        AND (valid_from > DATE '2024-06-12' OR valid_to < DATE '2024-06-12') IS NOT TRUE
    GROUP BY ALL
)
SELECT
    plan_order_id, item_code, location_dc, quantity,
    try_strptime(regexp_extract(ship_date, '^\d{8}'), '%Y%m%d')::DATE AS shipped_on,
    coalesce(transit, 0)::INT AS transit_days,
    shipped_on + transit_days AS expected_on,
    expected_on < DATE '2024-06-12' AS overdue
FROM plan LEFT JOIN routes USING (source_location, location_dc)
WHERE order_kind IN ('PURCHASE', 'TRANSFER') AND shipped_on <= DATE '2024-06-12'

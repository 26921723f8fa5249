WITH plan AS (
    SELECT DISTINCT * FROM supply_orders WHERE exported_at = (SELECT max(exported_at) FROM supply_orders)
), proposals AS (
    SELECT
        *,
        md5(concat(location_dc, '|', source_location, '|', planner_id, '|', coalesce(shipment_id, plan_order_id || '')))
            AS group_id,
        try_strptime(regexp_extract(ship_date, '^\d{8}'), '%Y%m%d')::DATE AS ships_on
    FROM plan
    WHERE order_kind = 'PURCHASE' AND source_location NOT LIKE 'DC%' AND location_dc NOT LIKE 'DS%'
)
SELECT
    group_id, item_code, uom,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(*) AS order_count,
    max(max(ships_on)) OVER (PARTITION BY group_id) AS need_by_date
FROM proposals
GROUP BY group_id, item_code, uom

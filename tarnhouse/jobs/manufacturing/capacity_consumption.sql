WITH plan AS (
    SELECT DISTINCT * FROM supply_orders WHERE exported_at = (SELECT max(exported_at) FROM supply_orders)
), links AS (
    SELECT key_value AS resource_id, list(DISTINCT cvalue ORDER BY cvalue) AS linked
    FROM control_rows
    WHERE active_flg AND table_id = 'SECONDARY_RESOURCE' AND cvalue IS NOT NULL
    GROUP BY ALL
), rates AS (
    SELECT item_code, r.resource_id, max(r.hours_per_unit) AS per_unit
    FROM product_master, unnest(routings) AS entries(r)
    GROUP BY ALL
), at_plants AS (
    SELECT
        plan_order_id,
        linked[1] AS second_resource,
        linked[2] AS third_resource,
        coalesce(quantity * a.per_unit, 0)::DECIMAL(28, 6) AS primary_hours,
        coalesce(quantity * b.per_unit, 0)::DECIMAL(28, 6) AS second_hours,
        coalesce(quantity * c.per_unit, 0)::DECIMAL(28, 6) AS third_hours
    FROM plan
    LEFT JOIN links USING (resource_id)
    LEFT JOIN rates a ON a.item_code = plan.item_code AND a.resource_id = plan.resource_id
    LEFT JOIN rates b ON b.item_code = plan.item_code AND b.resource_id = linked[1]
    LEFT JOIN rates c ON c.item_code = plan.item_code AND c.resource_id = linked[2]
    WHERE location_dc[:2] IN ('PL', 'EM')
)
SELECT plan_order_id, at_plants.* EXCLUDE (plan_order_id)
FROM plan LEFT JOIN at_plants USING (plan_order_id)
WHERE order_kind = 'PRODUCTION'

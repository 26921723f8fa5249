WITH weekly AS (
    SELECT DISTINCT *, exported_at::DATE + (6 - dayofweek(exported_at))::INT AS generation_date FROM supply_orders
)
SELECT
    generation_date, plan_order_id, order_kind, item_code, location_dc, quantity,
    try_strptime(regexp_extract(ship_date, '^\d{8}'), '%Y%m%d')::DATE AS ship_date
FROM weekly
WHERE generation_date > DATE '2023-05-30'
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY generation_date)

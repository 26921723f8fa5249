WITH plan AS (
    SELECT DISTINCT * FROM supply_orders WHERE exported_at = (SELECT max(exported_at) FROM supply_orders)
), dated AS (
    SELECT *, try_strptime(regexp_extract(ship_date, '^\d{8}'), '%Y%m%d')::DATE AS ships_on
    FROM plan
    WHERE order_kind = 'PLANNED' AND ships_on IS NOT NULL
)
SELECT
    exported_at::DATE + (6 - dayofweek(exported_at))::INT AS generation_date,
    item_code, location_dc, source_location, resource_id, uom,
    last_day(ships_on) AS planned_month,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(*) AS order_count
FROM dated
GROUP BY ALL

WITH plan AS (
    SELECT DISTINCT * FROM supply_orders WHERE exported_at = (SELECT max(exported_at) FROM supply_orders)
), dated AS (
    SELECT
        *,
        exported_at::DATE + (6 - dayofweek(exported_at))::INT AS generation_date,
        try_strptime(regexp_extract(ship_date, '^\d{8}'), '%Y%m%d')::DATE AS ships_on
    FROM plan
    WHERE order_kind = 'PLANNED' AND item_code IS NOT NULL AND location_dc IS NOT NULL
), per_source AS (
    SELECT
        item_code, location_dc, uom, generation_date, source_location,
        'm' || date_diff('month', generation_date, ships_on) AS ahead,
        sum(quantity)::BIGINT AS planned
    FROM dated
    WHERE ships_on IS NOT NULL AND day(generation_date) <= 14
    GROUP BY ALL
)
PIVOT per_source
ON ahead IN ('m1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11', 'm12')
USING max(planned)
GROUP BY item_code, location_dc, uom, generation_date

WITH own_sizes AS (
    SELECT item_code, rate.uom, max(rate.pieces) AS pieces
    FROM product_master, unnest(uom_rates) AS entries(rate)
    WHERE rate.pieces > 0
    GROUP BY ALL
), global_sizes AS (
    SELECT key_value AS uom, max(nvalue) AS pieces
    FROM control_rows
    WHERE active_flg AND table_id = 'UOM' AND nvalue > 0
    GROUP BY ALL
), made AS (
    SELECT DISTINCT item_code, site.warehouse
    FROM product_master, unnest(sites) AS entries(site)
    WHERE site.make_buy = 'Make' AND site.status = 'Active' AND site.warehouse IS NOT NULL
), parts AS (
    SELECT item_code, place, c.* FROM product_master, unnest(components) WITH ORDINALITY AS entries(c, place)
)
SELECT
    parts.item_code AS parent_item,
    warehouse,
    place::INT AS sequence_no,
    component_code AS component_item,
    round((
        quantity * coalesce(own.pieces, usual.pieces)::DOUBLE
        / nullif(parent_quantity * coalesce(parent_own.pieces, parent_usual.pieces)::DOUBLE, 0)
    )::DECIMAL(30, 13), 5)::DECIMAL(20, 5) AS usage_rate
FROM parts
JOIN made USING (item_code)
LEFT JOIN own_sizes own ON own.item_code = component_code AND own.uom = parts.uom
LEFT JOIN global_sizes usual ON usual.uom = parts.uom
LEFT JOIN own_sizes parent_own ON parent_own.item_code = parts.item_code AND parent_own.uom = parent_uom
LEFT JOIN global_sizes parent_usual ON parent_usual.uom = parent_uom
WHERE component_code IS NOT NULL

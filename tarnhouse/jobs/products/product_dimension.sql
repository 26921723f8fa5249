WITH own_sizes AS (
    SELECT item_code, rate.uom, max(rate.pieces) AS own_size
    FROM product_master, unnest(uom_rates) AS entries(rate)
    WHERE rate.pieces > 0
    GROUP BY ALL
), global_sizes AS (
    SELECT key_value AS uom, max(nvalue) AS global_size
    FROM control_rows
    WHERE active_flg AND table_id = 'UOM' AND nvalue > 0
    GROUP BY ALL
)
SELECT
    sha256(p.item_code || '||' || source_system) AS item_key,
    source_system,
    p.item_code,
    coalesce(nullif(trim(description, ' '), ''), 'Unknown') AS description,
    coalesce(nullif(trim(item_type, ' '), ''), 'Unknown') AS item_type,
    coalesce(nullif(trim(style, ' '), ''), 'Unknown') AS style,
    coalesce(nullif(trim(brand, ' '), ''), 'Unknown') AS brand,
    coalesce(nullif(trim(std_uom, ' '), ''), 'Unknown') AS std_uom,
    coalesce(nullif(trim(origin, ' '), ''), 'Unknown') AS origin,
    coalesce(own_case.own_size, any_case.global_size)::DOUBLE AS pieces_per_case,
    coalesce(own_std.own_size, any_std.global_size)::DOUBLE AS pieces_per_std
FROM (SELECT *, unnest(['ERP1', 'ERP2', 'ERP3']) AS source_system FROM product_master) AS p
LEFT JOIN own_sizes AS own_case ON own_case.item_code = p.item_code AND own_case.uom = 'CA'
LEFT JOIN own_sizes AS own_std ON own_std.item_code = p.item_code AND own_std.uom = p.std_uom
LEFT JOIN global_sizes AS any_case ON any_case.uom = 'CA'
LEFT JOIN global_sizes AS any_std ON any_std.uom = p.std_uom
UNION ALL
SELECT '0', 'DEFAULT', 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL, NULL

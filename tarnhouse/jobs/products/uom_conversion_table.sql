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
), wanted AS (
    SELECT item_code, uom, place
    FROM product_master, unnest(['PR', 'BX', 'CA', 'GR', std_uom]) WITH ORDINALITY AS units(uom, place)
), sized AS (
    SELECT item_code, list(coalesce(o.pieces, g.pieces)::DOUBLE ORDER BY place) AS sizes
    FROM wanted
    LEFT JOIN own_sizes o USING (item_code, uom)
    LEFT JOIN global_sizes g USING (uom)
    GROUP BY ALL
)
SELECT
    item_code, sizes[1] AS per_pair, sizes[2] AS per_box, sizes[3] AS per_case, sizes[4] AS per_gross,
    sizes[3] / sizes[5] AS std_per_case
FROM sized

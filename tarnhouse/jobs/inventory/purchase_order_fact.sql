WITH purchases AS (
    SELECT *, try_strptime(regexp_extract(ship_date, '^\d{8}'), '%Y%m%d')::DATE AS ships_on
    FROM supply_orders
    WHERE order_kind = 'PURCHASE'
    QUALIFY row_number() OVER (PARTITION BY plan_order_id ORDER BY exported_at DESC) = 1
), own_sizes AS (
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
    plan_order_id,
    sha256(plan_order_id || '||ERP1') AS line_key,
    coalesce(sha256(item_code || '||ERP1'), '0') AS item_key,
    coalesce(sha256(location_dc || '||ERP1'), '0') AS warehouse_key,
    coalesce(sha256(source_location || '||ERP1'), '0') AS supplier_key,
    CASE WHEN year(ships_on) >= 1900 THEN ships_on END AS ship_date,
    quantity * coalesce(own_size, global_size)::DOUBLE AS pieces,
    (quantity * unit_price)::DECIMAL(32, 4) AS amount_usd,
    exported_at < (SELECT max(exported_at) FROM supply_orders) AS deleted
FROM purchases LEFT JOIN own_sizes USING (item_code, uom) LEFT JOIN global_sizes USING (uom)

WITH lots AS (
    SELECT DISTINCT * FROM inventory_lots WHERE deleted IS NOT TRUE QUALIFY snapshot_date = max(snapshot_date) OVER ()
), on_hand AS (
    SELECT
        snapshot_date, source_system, warehouse, subinventory, item_code, lot_number, expiry_date,
        sum(quantity)::BIGINT AS pieces
    FROM lots
    WHERE subinventory IS DISTINCT FROM 'TRANSIT'
    GROUP BY ALL
), own_sizes AS (
    SELECT item_code, max(rate.pieces) AS per_case
    FROM product_master, unnest(uom_rates) AS entries(rate)
    WHERE rate.pieces > 0 AND rate.uom = 'CA'
    GROUP BY ALL
), yearly AS (
    SELECT item_code AS costed_item, c.cost_year, sum(c.cost)::DECIMAL(18, 4) AS cost
    FROM product_master, unnest(costs) AS entries(c)
    GROUP BY ALL
)
SELECT
    on_hand.*,
    pieces / if(std_uom = 'PR', 2, 1) AS std_quantity,
    pieces / coalesce(per_case, (
        SELECT max(nvalue) FROM control_rows WHERE active_flg AND table_id = 'UOM' AND key_value = 'CA' AND nvalue > 0
    ))::DOUBLE AS cases,
    (pieces * cost)::DECIMAL(28, 4) AS stock_value,
    CASE
        WHEN expiry_date < DATE '2024-06-12' THEN 'Expired'
        WHEN expiry_date <= DATE '2024-12-12' THEN 'Hold'
        ELSE 'Good'
    END AS lot_status
FROM on_hand
JOIN product_master USING (item_code)
LEFT JOIN own_sizes USING (item_code)
LEFT JOIN yearly ON costed_item = item_code AND cost_year = year(snapshot_date)
WHERE pieces <> 0

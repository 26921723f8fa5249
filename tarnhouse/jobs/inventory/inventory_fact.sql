WITH stock AS (
    SELECT
        item_code, warehouse,
        coalesce(subinventory, 'Unknown') AS subinventory,
        coalesce(lot_number, 'Unknown') AS lot_number,
        snapshot_date, source_system,
        coalesce(sum(quantity), 0)::BIGINT AS pieces,
        max(expiry_date) AS expiry_date
    FROM (SELECT DISTINCT * FROM inventory_lots)
    WHERE item_code IS NOT NULL AND warehouse IS NOT NULL AND deleted IS NOT TRUE
    GROUP BY 1, 2, 3, 4, 5, 6
), yearly AS (
    SELECT item_code AS costed_item, c.cost_year, sum(c.cost)::DECIMAL(18, 4) AS unit_cost
    FROM product_master, unnest(costs) AS entries(c)
    WHERE coalesce(c.component, '') NOT IN ('Overhead', 'Markup')
    GROUP BY ALL
)
SELECT
    sha256(concat_ws('||', item_code, warehouse, subinventory, lot_number, snapshot_date, source_system)) AS stock_key,
    sha256(item_code || '||' || source_system) AS item_key,
    sha256(warehouse || '||' || source_system) AS warehouse_key,
    stock.*,
    unit_cost
FROM stock LEFT JOIN yearly ON costed_item = item_code AND cost_year = year(snapshot_date)

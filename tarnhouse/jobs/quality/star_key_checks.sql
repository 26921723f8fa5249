WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), stock AS (
    SELECT DISTINCT
        snapshot_date, source_system, item_code, warehouse,
        coalesce(subinventory, 'Unknown'), coalesce(lot_number, 'Unknown')
    FROM inventory_lots
    WHERE item_code IS NOT NULL AND warehouse IS NOT NULL AND deleted IS NOT TRUE
), purchases AS (
    SELECT DISTINCT * FROM supply_orders
    WHERE order_kind = 'PURCHASE' AND exported_at = (SELECT max(exported_at) FROM supply_orders)
), pointers(fact_table, key_column, source_system, code) AS (
    SELECT 'order_lines', 'account_key', source_system, account_id::VARCHAR FROM lines
    UNION ALL SELECT 'order_lines', 'item_key', source_system, item_code FROM lines
    UNION ALL SELECT 'order_lines', 'warehouse_key', source_system, warehouse FROM lines
    UNION ALL SELECT 'inventory', 'item_key', source_system, item_code FROM stock
    UNION ALL SELECT 'inventory', 'warehouse_key', source_system, warehouse FROM stock
    UNION ALL SELECT 'purchase_orders', 'item_key', 'ERP1', item_code FROM purchases
    UNION ALL SELECT 'purchase_orders', 'warehouse_key', 'ERP1', location_dc FROM purchases
), members(key_column, source_system, code, found) AS (
    SELECT 'account_key', source_system, account_id::VARCHAR, true FROM account_extracts
    UNION SELECT 'item_key', unnest(['ERP1', 'ERP2', 'ERP3']), item_code, true FROM product_master
    UNION SELECT 'warehouse_key', source_system, warehouse, true FROM org_master WHERE row_kind = 'WAREHOUSE'
)
SELECT
    fact_table, key_column, source_system,
    count(*) AS checked_rows,
    count(*) - count(code) AS unknown_rows,
    count(code) FILTER (found IS NULL) AS orphan_rows,
    count(DISTINCT code) FILTER (found IS NULL) AS orphan_keys,
    orphan_rows = 0 AS passed
FROM pointers LEFT JOIN members USING (key_column, source_system, code)
GROUP BY 1, 2, 3

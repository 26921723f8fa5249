WITH pointers AS (
    SELECT
        'order_account' AS check_name,
        account_id || '|' || source_system AS target,
        target IN (SELECT account_id || '|' || source_system FROM account_extracts) AS found
    FROM order_extracts
    UNION ALL SELECT 'order_item', item_code, item_code IN (SELECT item_code FROM product_master) FROM order_extracts
    UNION ALL SELECT 'supply_item', item_code, item_code IN (SELECT item_code FROM product_master) FROM supply_orders
    UNION ALL
    SELECT 'inventory_item', item_code, item_code IN (SELECT item_code FROM product_master) FROM inventory_lots
)
SELECT
    checks.check_name,
    count(pointers.check_name) AS checked_rows,
    count(pointers.check_name) - count(target) AS null_rows,
    count(target) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT target) FILTER (found IS NOT TRUE) AS orphan_keys,
    null_rows = 0 AND orphan_rows = 0 AS passed
FROM unnest(['order_account', 'order_item', 'inventory_item', 'supply_item']) AS checks(check_name)
LEFT JOIN pointers ON pointers.check_name = checks.check_name
GROUP BY checks.check_name

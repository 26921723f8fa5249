SELECT
    interface_name,
    year(dated)::INT AS period_year,
    month(dated)::INT AS period_month,
    count(*) AS row_count,
    count(DISTINCT item_code) AS item_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_total
FROM (
    SELECT 'order_extracts' AS interface_name, request_date AS dated, item_code, quantity FROM order_extracts
    UNION ALL SELECT 'inventory_lots', snapshot_date, item_code, quantity FROM inventory_lots
    UNION ALL SELECT 'supply_orders', exported_at::DATE, item_code, quantity FROM supply_orders
)
GROUP BY ALL

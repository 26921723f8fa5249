SELECT
    date_trunc('month', exported_at)::DATE AS archive_month,
    plan_order_id, exported_at, order_kind, item_code, quantity
FROM supply_orders
QUALIFY row_number() OVER (PARTITION BY archive_month, plan_order_id ORDER BY exported_at DESC) = 1

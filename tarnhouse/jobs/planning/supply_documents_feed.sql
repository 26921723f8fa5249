WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), plan AS (
    SELECT DISTINCT * FROM supply_orders WHERE exported_at = (SELECT max(exported_at) FROM supply_orders)
), replacements AS (
    SELECT
        item_code,
        entry.warehouse,
        min(entry.successor) FILTER (entry.kind = 'HIST') AS historical,
        min(entry.successor) FILTER (entry.kind = 'CURR') AS present
    FROM product_master, unnest(successors) AS entries(entry)
    WHERE entry.valid_from <= DATE '2024-06-12'
    GROUP BY ALL
), documents AS (
    SELECT 'CUSTOMER' AS doc_type, line_id AS doc_id, item_code, warehouse, quantity, uom, NULL AS vendor
    FROM lines
    WHERE booked_flag = 'Y' AND upper(status) IN ('BOOKED', 'AWAITING_SHIPPING')
    UNION ALL
    SELECT order_kind, plan_order_id, item_code, location_dc, quantity, uom, source_location
    FROM plan
    WHERE order_kind IN ('PURCHASE', 'TRANSFER')
), substituted AS (
    SELECT
        doc_type, doc_id, coalesce(present, historical, documents.item_code) AS item_code,
        warehouse AS location_code, quantity, uom, vendor
    FROM documents LEFT JOIN replacements USING (item_code, warehouse)
    WHERE quantity > 0 AND historical IS DISTINCT FROM 'dis'
)
SELECT *, coalesce(item_code IN (SELECT item_code FROM product_master), false) AS in_master FROM substituted

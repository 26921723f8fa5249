WITH replacements AS (
    SELECT item_code, entry.warehouse, first(entry.successor ORDER BY entry.kind, entry.successor) AS successor
    FROM product_master, unnest(successors) AS entries(entry)
    WHERE entry.kind IN ('CURR', 'HIST') AND entry.valid_from <= DATE '2024-06-12' AND entry.successor <> 'dis'
    GROUP BY ALL
), excluded AS (
    SELECT key_value AS subinventory FROM control_rows
    WHERE active_flg AND table_id = 'EXCLUDED_STOCK' AND DATE '2024-06-12' BETWEEN valid_from AND valid_to
)
SELECT
    coalesce(successor, lots.item_code) AS item_code,
    warehouse,
    if(lots.expiry_date > DATE '2025-12-12', DATE '2026-06-16', coalesce(lots.expiry_date, DATE '2025-12-12'))
        AS expiry_date,
    sum(lots.quantity)::BIGINT AS quantity
FROM (SELECT DISTINCT * FROM inventory_lots) lots
JOIN product_master USING (item_code)
ANTI JOIN excluded USING (subinventory)
LEFT JOIN replacements USING (item_code, warehouse)
WHERE strftime(snapshot_date, '%Y-%m') = '2024-06'
    AND deleted IS NOT TRUE
    AND lots.quantity > 0
    AND subinventory IS NOT NULL
    AND (lots.expiry_date IS NULL OR lots.expiry_date >= DATE '2024-06-12')
    AND (item_type IS NULL OR item_type IN ('FINISHED GOODS', 'ACCESSORIES'))
GROUP BY ALL

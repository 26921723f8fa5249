WITH plan AS (
    SELECT DISTINCT * FROM supply_orders WHERE exported_at = (SELECT max(exported_at) FROM supply_orders)
), offers AS (
    SELECT
        item_code, uom, source_location AS vendor,
        min(unit_price) AS price, sum(quantity)::BIGINT AS bought, sum(quantity * unit_price) AS spend
    FROM plan
    WHERE order_kind = 'PURCHASE' AND quantity > 0 AND unit_price > 0
        AND item_code IS NOT NULL AND uom IS NOT NULL AND source_location IS NOT NULL
    GROUP BY ALL
)
SELECT
    item_code, uom, vendor, price AS unit_price, bought AS quantity,
    count(*) OVER item AS vendor_count,
    (sum(spend) OVER item - (sum(bought) OVER item)::BIGINT * price)::DECIMAL(32, 4) AS possible_saving_usd
FROM offers
WINDOW item AS (PARTITION BY item_code, uom)
QUALIFY rank() OVER (PARTITION BY item_code, uom ORDER BY price) = 1

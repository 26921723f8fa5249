WITH stock AS (
    SELECT
        snapshot_date, warehouse, item_code,
        coalesce(sum(quantity), 0)::BIGINT AS total_pieces,
        coalesce(sum(quantity) FILTER (subinventory = 'AVAIL'), 0)::BIGINT AS available_pieces
    FROM (SELECT DISTINCT * FROM inventory_lots WHERE deleted IS NOT TRUE)
    GROUP BY ALL
), yearly AS (
    SELECT
        item_code, c.cost_year,
        sum(c.cost)::DECIMAL(18, 4) AS cost,
        (sum(c.cost) FILTER (c.component IN ('Overhead', 'Markup')))::DECIMAL(18, 4) AS markup
    FROM product_master, unnest(costs) AS entries(c)
    GROUP BY ALL
)
SELECT
    stock.*,
    total_pieces / if(std_uom = 'PR', 2, 1) AS std_quantity,
    (total_pieces * cost)::DECIMAL(28, 4) AS stock_value,
    (total_pieces * markup)::DECIMAL(28, 4) AS markup_value
FROM stock
JOIN product_master USING (item_code)
LEFT JOIN yearly ON yearly.item_code = stock.item_code AND cost_year = year(snapshot_date)

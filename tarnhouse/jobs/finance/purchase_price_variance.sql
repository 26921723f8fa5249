WITH plan AS (
    SELECT DISTINCT * FROM supply_orders WHERE exported_at = (SELECT max(exported_at) FROM supply_orders)
), own_sizes AS (
    SELECT item_code, rate.uom, max(rate.pieces) AS pieces
    FROM product_master, unnest(uom_rates) AS entries(rate)
    WHERE rate.pieces > 0
    GROUP BY ALL
), global_sizes AS (
    SELECT key_value AS uom, max(nvalue) AS pieces
    FROM control_rows
    WHERE active_flg AND table_id = 'UOM' AND nvalue > 0
    GROUP BY ALL
), yearly AS (
    SELECT
        item_code, c.cost_year,
        sum(if(c.component IN ('Overhead', 'Markup'), 0, coalesce(c.cost, 0)))::DECIMAL(18, 4) AS standard_cost,
        sum(if(c.component IN ('Overhead', 'Markup'), coalesce(c.cost, 0), 0))::DECIMAL(18, 4) AS markup
    FROM product_master, unnest(costs) AS entries(c)
    GROUP BY ALL
), purchases AS (
    SELECT plan.*, year(exported_at) AS cost_year, coalesce(o.pieces, g.pieces)::DECIMAL(20, 6) AS pieces
    FROM plan
    SEMI JOIN product_master USING (item_code)
    LEFT JOIN own_sizes o USING (item_code, uom)
    LEFT JOIN global_sizes g USING (uom)
    WHERE order_kind = 'PURCHASE'
)
SELECT
    plan_order_id, standard_cost, markup,
    unit_price::DOUBLE / pieces::DOUBLE AS piece_price,
    round(quantity * (unit_price - pieces * standard_cost), 2)::DECIMAL(24, 2) AS price_variance
FROM purchases LEFT JOIN yearly USING (item_code, cost_year)

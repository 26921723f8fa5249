SELECT
    item_code, c.cost_year,
    coalesce(sum(c.cost) FILTER (c.component = 'Material'), 0)::DECIMAL(18, 4) AS material_cost,
    coalesce(sum(c.cost) FILTER (c.component = 'Factory'), 0)::DECIMAL(18, 4) AS factory_cost,
    coalesce(sum(c.cost) FILTER (c.component = 'Overhead'), 0)::DECIMAL(18, 4) AS overhead_cost,
    coalesce(sum(c.cost) FILTER (c.component = 'Markup'), 0)::DECIMAL(18, 4) AS markup_cost,
    coalesce(sum(if(c.component IN ('Overhead', 'Markup'), 0, c.cost)), 0)::DECIMAL(18, 4) AS standard_cost,
    coalesce(sum(c.cost), 0)::DECIMAL(18, 4) AS transfer_cost
FROM product_master, unnest(costs) AS entries(c)
WHERE c.cost_year IS NOT NULL
GROUP BY ALL

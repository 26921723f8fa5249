WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), accounts AS (
    SELECT * FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, account_id ORDER BY row_id DESC) = 1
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
    SELECT item_code AS costed_item, c.cost_year, sum(c.cost)::DOUBLE AS cost
    FROM product_master, unnest(costs) AS entries(c)
    GROUP BY ALL
), sold AS (
    SELECT
        style, sales_region,
        quantity * coalesce(o.pieces, g.pieces)::DOUBLE AS sold_pieces,
        sold_pieces / if(std_uom = 'PR', 2, 1) AS units,
        amount::DOUBLE / nullif(spot_rate, 0)::DOUBLE AS price_usd,
        sold_pieces * cost AS cost_usd
    FROM lines
    JOIN accounts USING (source_system, account_id)
    JOIN product_master USING (item_code)
    LEFT JOIN own_sizes o USING (item_code, uom)
    LEFT JOIN global_sizes g USING (uom)
    LEFT JOIN yearly ON costed_item = item_code AND cost_year = year(invoice_date)
    WHERE invoice_date BETWEEN DATE '2023-06-01' AND DATE '2024-05-31'
        AND quantity > 0
        AND trim(customer_type, ' ') IS DISTINCT FROM 'I'
)
SELECT
    style, sales_region,
    count(*) AS line_count,
    sum(units) AS std_units,
    sum(price_usd) / sum(units) FILTER (price_usd IS NOT NULL) AS unit_price_usd,
    sum(cost_usd) / sum(units) FILTER (cost_usd IS NOT NULL) AS unit_cost_usd
FROM sold
WHERE style IS NOT NULL AND sales_region IS NOT NULL AND units IS NOT NULL
GROUP BY ALL

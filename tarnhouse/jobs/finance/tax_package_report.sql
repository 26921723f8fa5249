WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), accounts AS (
    SELECT
        source_system, account_id,
        nullif(nullif(trim(COLUMNS('account_name|customer_type'), ' '), ''), 'null')
    FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, account_id ORDER BY row_id DESC) = 1
), own_sizes AS (
    SELECT item_code, rate.uom, max(rate.pieces) AS own_size
    FROM product_master, unnest(uom_rates) AS entries(rate)
    WHERE rate.pieces > 0
    GROUP BY ALL
), yearly AS (
    SELECT item_code AS costed_item, c.cost_year, sum(c.cost)::DECIMAL(18, 4) AS piece_cost
    FROM product_master, unnest(costs) AS entries(c)
    GROUP BY ALL
), sites AS (
    SELECT * FROM org_master
    WHERE row_kind = 'WAREHOUSE' AND source_system IS NOT NULL AND warehouse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, warehouse ORDER BY row_no DESC) = 1
), addresses AS (
    SELECT order_id, country, state, county FROM order_supplements
    WHERE row_kind = 'SHIP_TO'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id DESC) = 1
), invoiced AS (
    SELECT
        *,
        coalesce(amount, quantity, 0) < 0 AS returned,
        round((amount / nullif(spot_rate, 0))::DECIMAL(30, 9), 2) AS usd,
        round(quantity::HUGEINT * coalesce(own_size, MAP {'PC': 1, 'PR': 2}[uom]) * piece_cost, 2) AS line_cost
    FROM lines
    LEFT JOIN own_sizes USING (item_code, uom)
    LEFT JOIN yearly ON costed_item = item_code AND cost_year = year(invoice_date)
    WHERE invoice_date IS NOT NULL
)
SELECT
    coalesce(nullif(trim(legal_entity, ' '), ''), 'Unknown') AS legal_entity,
    (year(invoice_date) + if(month(invoice_date) >= 7, 1, 0))::INT AS fiscal_year,
    date_trunc('month', invoice_date)::DATE AS invoice_month,
    warehouse, source_system, account_id, currency,
    coalesce(nullif(trim(upper(ship_to.country), ' '), ''), 'Unknown') AS ship_to_country,
    coalesce(nullif(trim(upper(ship_to.state), ' '), ''), 'Unknown') AS ship_to_state,
    coalesce(nullif(trim(upper(ship_to.county), ' '), ''), 'Unknown') AS ship_to_county,
    coalesce(a.account_name, 'Unknown') AS account_name,
    CASE WHEN a.account_id IS NULL THEN 'Unknown' WHEN a.customer_type = 'I' THEN 'Internal' ELSE 'External' END
        AS customer_type,
    coalesce(sum(amount), 0)::DECIMAL(24, 2) AS net_sales,
    coalesce(sum(usd) FILTER (NOT returned), 0)::DECIMAL(24, 2) AS gross_sales_usd,
    coalesce(-sum(usd) FILTER (returned), 0)::DECIMAL(24, 2) AS returns_usd,
    coalesce(sum(usd), 0)::DECIMAL(24, 2) AS net_sales_usd,
    coalesce(sum(line_cost), 0)::DECIMAL(24, 2) AS cost_usd,
    count(*) AS line_count,
    count(*) - count(usd) AS unconverted_lines,
    count(*) - count(line_cost) AS uncosted_lines
FROM invoiced
LEFT JOIN accounts a USING (source_system, account_id)
LEFT JOIN sites USING (source_system, warehouse)
LEFT JOIN addresses AS ship_to USING (order_id)
GROUP BY ALL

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
), sold AS (
    SELECT
        date_trunc('month', invoice_date)::DATE AS invoice_month,
        source_system, account_id, item_code, account_name, quantity,
        quantity * coalesce(o.pieces, g.pieces, 1)::DOUBLE AS units,
        coalesce(amount / nullif(spot_rate, 0), 0)::DECIMAL(30, 9) AS usd
    FROM lines
    JOIN accounts USING (source_system, account_id)
    JOIN product_master USING (item_code)
    LEFT JOIN own_sizes o USING (item_code, uom)
    LEFT JOIN global_sizes g USING (uom)
    WHERE invoice_date BETWEEN DATE '2023-06-01' AND DATE '2024-05-31'
        AND quantity <> 0
        AND item_type <> 'EXPENSE'
        AND trim(customer_type, ' ') IS DISTINCT FROM 'I'
)
SELECT
    invoice_month, source_system, account_id, item_code, account_name,
    sum(units) AS net_units,
    sum(if(quantity < 0, units, 0)) AS return_units,
    round(sum(usd), 2)::DECIMAL(24, 2) AS net_usd,
    round(sum(if(quantity < 0, usd, 0)), 2)::DECIMAL(24, 2) AS return_usd
FROM sold
GROUP BY ALL

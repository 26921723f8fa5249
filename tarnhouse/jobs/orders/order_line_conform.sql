WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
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
)
SELECT
    line_id,
    sha256(line_id || '||' || source_system) AS line_key,
    sha256(order_id || '||' || source_system) AS order_key,
    coalesce(sha256(account_id || '||' || source_system), '0') AS account_key,
    coalesce(sha256(item_code || '||' || source_system), '0') AS item_key,
    coalesce(sha256(warehouse || '||' || source_system), '0') AS warehouse_key,
    upper(status) AS status,
    CASE WHEN year(request_date) >= 1900 THEN request_date END AS request_date,
    quantity * coalesce(o.pieces, g.pieces)::DOUBLE AS pieces,
    amount::DOUBLE / nullif(spot_rate, 0)::DOUBLE AS amount_usd
FROM lines
LEFT JOIN own_sizes o USING (item_code, uom)
LEFT JOIN global_sizes g USING (uom)

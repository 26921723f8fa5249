WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), settings AS (
    SELECT * FROM control_rows
    WHERE active_flg AND table_id = 'CONTROLS' AND DATE '2024-06-12' BETWEEN valid_from AND valid_to
), periods AS (
    SELECT key_value, try_cast(regexp_extract(first(cvalue ORDER BY row_no), '^\d{6}$') AS INT) AS period
    FROM settings
    GROUP BY ALL
), replacements AS (
    SELECT
        item_code,
        entry.warehouse,
        min(entry.successor) FILTER (entry.kind = 'HIST') AS historical,
        min(entry.successor) FILTER (entry.kind = 'CURR') AS present
    FROM product_master, unnest(successors) AS entries(entry)
    WHERE entry.valid_from <= DATE '2024-06-12'
    GROUP BY ALL
)
SELECT
    coalesce(present, historical, lines.item_code) AS item_code,
    warehouse, channel, uom,
    strftime(request_date, '%Y%m')::INT AS demand_period,
    coalesce(sum(lines.quantity), 0)::BIGINT AS quantity,
    count(*) AS order_lines
FROM lines
JOIN product_master USING (item_code)
LEFT JOIN replacements USING (item_code, warehouse)
WHERE source_system IN (SELECT cvalue FROM settings WHERE key_value = 'SOURCE_SYSTEM')
    AND booked_flag = 'Y'
    AND upper(status) IS DISTINCT FROM 'CANCELLED'
    AND item_type IN ('FINISHED GOODS', 'ACCESSORIES')
    AND historical IS DISTINCT FROM 'dis'
    AND demand_period >= coalesce((SELECT period FROM periods WHERE key_value = 'START_PERIOD'), 202406)
    AND demand_period < coalesce((SELECT period FROM periods WHERE key_value = 'CURRENT_PERIOD'), 202406)
GROUP BY ALL

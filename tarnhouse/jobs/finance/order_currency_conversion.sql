WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), rates AS (
    SELECT * FROM control_rows
    WHERE active_flg AND nvalue > 0
    QUALIFY row_number() OVER (PARTITION BY table_id, key_value, cvalue ORDER BY row_no) = 1
)
SELECT
    line_id,
    CASE
        WHEN currency = 'USD' THEN 'USD' ELSE coalesce(d.table_id, a.table_id, b.table_id, 'FX_NONE')[4:]
    END AS rate_type,
    CASE WHEN currency = 'USD' THEN 1 ELSE coalesce(d.nvalue, a.nvalue, b.nvalue) END::DECIMAL(16, 6) AS rate,
    amount::DOUBLE / rate::DOUBLE AS amount_usd
FROM lines
LEFT JOIN rates d
    ON d.table_id = 'FX_DAILY' AND d.key_value = currency AND d.cvalue = strftime(ordered_at, '%Y-%m-%d')
LEFT JOIN rates a
    ON a.table_id = 'FX_AVERAGE' AND a.key_value = currency AND a.cvalue = strftime(ordered_at, '%Y-%m')
LEFT JOIN rates b
    ON b.table_id = 'FX_BUDGET' AND b.key_value = currency
    AND '20' || b.cvalue = strftime(ordered_at + INTERVAL 6 MONTH, '%Y')

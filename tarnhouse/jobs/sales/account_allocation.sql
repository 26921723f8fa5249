WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), accounts AS (
    SELECT * FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, account_id ORDER BY row_id DESC) = 1
), entries AS (
    SELECT account_id, item_code, uom, quantity, NULL AS added
    FROM lines JOIN accounts USING (source_system, account_id)
    WHERE source_system = 'ERP1'
        AND customer_type = 'R'
        AND strftime(ordered_at, '%Y-%m') BETWEEN '2023-12' AND '2024-05'
        AND upper(lines.status) IS DISTINCT FROM 'CANCELLED'
    UNION ALL
    SELECT try_cast(cvalue AS BIGINT), key_value, 'CA', NULL, nvalue
    FROM control_rows
    WHERE active_flg AND table_id = 'ALLOCATION' AND cvalue SIMILAR TO '\d{1,18}'
)
SELECT
    account_id, item_code, uom,
    coalesce(sum(quantity), 0)::BIGINT AS demand_qty,
    coalesce(sum(added), 0)::DECIMAL(24, 6) AS manual_qty,
    round((demand_qty / 6)::DECIMAL(30, 9) + manual_qty, 2)::DECIMAL(24, 2) AS allocated_qty
FROM entries
WHERE item_code IS NOT NULL AND uom IS NOT NULL
GROUP BY account_id, item_code, uom

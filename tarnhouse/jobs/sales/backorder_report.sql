WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), accounts AS (
    SELECT * FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, account_id ORDER BY row_id DESC) = 1
), otherwise_held AS (
    SELECT line_id
    FROM lines, unnest(holds) AS entries(h)
    WHERE h.released IS NOT TRUE AND NOT EXISTS (
        SELECT 1 FROM control_rows WHERE active_flg AND table_id = 'INCLUDED_HOLDS' AND key_value = h.hold_name
    )
)
SELECT
    line_id,
    DATE '2024-06-30' AS month_end,
    item_code,
    backorder_qty,
    if(len([h FOR h IN holds IF h.released IS NOT TRUE]) > 0, 'On Hold', lines.status) AS status_name,
    round(
        (amount::DOUBLE * backorder_qty / nullif(quantity, 0) / nullif(coalesce(spot_rate, 1), 0))::DECIMAL(30, 8), 2
    )::DECIMAL(24, 2) AS value_usd
FROM lines
JOIN accounts USING (source_system, account_id)
ANTI JOIN otherwise_held USING (line_id)
WHERE booked_flag = 'Y'
    AND request_date BETWEEN DATE '1900-01-01' AND DATE '2024-06-11'
    AND backorder_qty <> 0
    AND upper(lines.status) NOT IN ('BLOCKED', 'CLOSED', 'CANCELLED', 'ENTERED')
    AND NOT regexp_matches(
        upper(order_type), 'SAMPLE|SAFETY STOCK|RETURN|CREDIT MEMO|REPLACEMENT|SERVICE|INTERCOMPANY|RMA'
    )
    AND trim(customer_type, ' ') IS DISTINCT FROM 'I'

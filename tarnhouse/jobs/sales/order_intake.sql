WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), accounts AS (
    SELECT * FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, account_id ORDER BY row_id DESC) = 1
), regions AS (
    SELECT key_value AS sales_region, first(cvalue ORDER BY row_no) AS global_region
    FROM control_rows
    WHERE active_flg AND table_id = 'REGIONS'
    GROUP BY ALL
)
SELECT
    line_id,
    ordered_at::DATE AS order_date,
    (year(ordered_at) + (month(ordered_at) >= 7)::INT)::INT AS fiscal_year,
    account_name, sales_region, global_region, brand, style,
    amount::DOUBLE / nullif(spot_rate, 0)::DOUBLE AS amount_usd
FROM lines
JOIN accounts USING (source_system, account_id)
JOIN product_master USING (item_code)
LEFT JOIN regions USING (sales_region)
WHERE booked_flag = 'Y' AND ordered_at >= TIMESTAMP '2020-07-01'

WITH versions AS (
    SELECT DISTINCT line_id, extract_no, date_trunc('month', invoice_date)::DATE AS invoice_month FROM order_extracts
), touches AS (
    SELECT invoice_month, lead(extract_no, 1, extract_no) OVER (PARTITION BY line_id ORDER BY extract_no) AS run
    FROM versions
), refreshes AS (
    SELECT invoice_month, max(run) AS refreshed_in FROM touches GROUP BY ALL
), lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), sites AS (
    SELECT * FROM org_master
    WHERE row_kind = 'WAREHOUSE' AND source_system IS NOT NULL AND warehouse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, warehouse ORDER BY row_no DESC) = 1
)
SELECT
    invoice_month,
    source_system,
    coalesce(nullif(trim(legal_entity, ' '), ''), 'Unknown') AS legal_entity,
    coalesce(nullif(trim(brand, ' '), ''), 'Unknown') AS brand,
    count(*) AS order_lines,
    count(DISTINCT account_id) AS customers,
    coalesce(sum(round((amount / nullif(spot_rate, 0))::DECIMAL(30, 9), 2)), 0)::DECIMAL(28, 2) AS amount_usd,
    refreshed_in
FROM lines
JOIN refreshes ON invoice_month = date_trunc('month', invoice_date)
LEFT JOIN sites USING (source_system, warehouse)
LEFT JOIN product_master AS p ON p.item_code = lines.item_code AND source_system IN ('ERP1', 'ERP2', 'ERP3')
GROUP BY 1, 2, 3, 4, 8

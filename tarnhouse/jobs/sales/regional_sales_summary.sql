WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), accounts AS (
    SELECT * FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, account_id ORDER BY row_id DESC) = 1
), ordered AS (
    SELECT
        coalesce(accounts.sales_region, 'Unknown') AS sales_region,
        date_trunc('month', ordered_at)::DATE AS order_month,
        account_id || '|' || source_system AS customer,
        invoice_date,
        (amount / nullif(spot_rate, 0))::DECIMAL(30, 10) AS usd
    FROM lines LEFT JOIN accounts USING (source_system, account_id)
    WHERE booked_flag = 'Y' AND ordered_at IS NOT NULL AND upper(lines.status) IS DISTINCT FROM 'CANCELLED'
)
SELECT
    CASE grouping(sales_region, order_month) WHEN 0 THEN 'month' WHEN 1 THEN 'region' ELSE 'total' END AS grain,
    sales_region,
    order_month,
    count(*) AS line_count,
    count(DISTINCT customer) AS customers,
    round(coalesce(sum(usd), 0), 2)::DECIMAL(24, 2) AS ordered_usd,
    round(coalesce(sum(usd) FILTER (invoice_date IS NOT NULL), 0), 2)::DECIMAL(24, 2) AS invoiced_usd
FROM ordered
GROUP BY ROLLUP (sales_region, order_month)

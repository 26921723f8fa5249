WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), accounts AS (
    SELECT * FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, account_id ORDER BY row_id DESC) = 1
), keyed AS (
    SELECT row_id AS account, invoice_date, currency, amount
    FROM lines LEFT JOIN accounts USING (source_system, account_id)
), monthly AS (
    SELECT account, date_trunc('month', invoice_date), currency, sum(amount) AS amount
    FROM keyed
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
), figures(table_name, row_count, unknown_rows, amount) AS (
    SELECT 'bronze_orders', count(*), 0, sum(amount) FROM lines
    UNION ALL SELECT 'bronze_accounts', count(*), 0, 0 FROM accounts
    UNION ALL SELECT 'silver_accounts', count(*) + 1, 1, 0 FROM accounts
    UNION ALL SELECT 'silver_orders', count(*), count(*) - count(account), sum(amount) FROM keyed
    UNION ALL SELECT 'gold_monthly_sales', count(*), count(*) - count(account), sum(amount) FROM monthly
)
SELECT table_name, row_count, unknown_rows, coalesce(amount, 0)::DECIMAL(28, 2) AS amount_total FROM figures

WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
)
SELECT
    source_system,
    order_id,
    max(account_id) AS account_id,
    max(currency) AS currency,
    max(customer_po) AS customer_po,
    max(ordered_at) AS ordered_at,
    max(request_date) FILTER (year(request_date) >= 1900) AS request_date,
    count(*) AS line_count,
    count(*) FILTER (upper(status) = 'CANCELLED') AS cancelled_lines,
    coalesce(sum(amount) FILTER (upper(status) IS DISTINCT FROM 'CANCELLED'), 0)::DECIMAL(24, 2) AS order_amount
FROM lines
GROUP BY ALL

WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
)
SELECT
    line_id, extract_no, trim(status, ' ') AS status, trim(customer_po, ' ') AS customer_po,
    quantity, amount, updated_at,
    coalesce(date_trunc('month', ordered_at)::DATE, DATE '1900-01-01') AS part_month
FROM lines

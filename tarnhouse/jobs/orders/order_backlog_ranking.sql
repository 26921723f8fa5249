WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), backlog AS (
    SELECT *, coalesce(list_position(['AWAITING_SHIPPING', 'BOOKED', 'BLOCKED'], upper(status)), 4) AS priority
    FROM lines
    WHERE status IS NULL OR upper(status) NOT IN ('CLOSED', 'SHIPPED', 'CANCELLED')
)
SELECT
    line_id,
    row_number() OVER (ORDER BY priority, request_date NULLS LAST, amount DESC NULLS LAST, line_id) AS place,
    priority, request_date, amount
FROM backlog

WITH versions AS (
    SELECT
        *,
        lag(status) OVER (PARTITION BY line_id ORDER BY extract_no) AS prior_status,
        first_value(status) OVER (PARTITION BY line_id ORDER BY extract_no DESC) AS last_status
    FROM (SELECT DISTINCT * FROM order_extracts)
)
SELECT
    line_id, order_id, item_code, currency,
    updated_at::DATE AS cancelled_on, quantity AS cancelled_qty, amount AS cancelled_amount, prior_status,
    coalesce(upper(last_status) = 'CANCELLED', false) AS still_cancelled
FROM versions
WHERE upper(status) = 'CANCELLED'
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no) = 1

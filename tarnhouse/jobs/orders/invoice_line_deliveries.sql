WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), delivered AS (
    SELECT
        line_id,
        max(d.delivery_id) AS last_delivery_id,
        max(d.delivery_date) AS last_delivery_date,
        string_agg(DISTINCT d.delivery_date::VARCHAR, ', ' ORDER BY d.delivery_date::VARCHAR) AS delivery_dates,
        string_agg(DISTINCT d.lot_number, ', ' ORDER BY d.lot_number) AS lot_numbers
    FROM lines, unnest(deliveries) AS entries(d)
    GROUP BY ALL
)
SELECT
    line_id, invoice_date, last_delivery_id, last_delivery_date, delivery_dates, lot_numbers,
    CASE WHEN channel = 'DS' AND year(request_date) >= 1900 THEN request_date - transit_days END AS required_ship_date,
    CASE WHEN channel = 'DS' AND year(promise_date) >= 1900 THEN promise_date - transit_days END AS confirmed_ship_date
FROM lines LEFT JOIN delivered USING (line_id)
WHERE invoice_date IS NOT NULL

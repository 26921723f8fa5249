WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
)
SELECT
    source_system, order_id, line_id, item_code, warehouse, d.delivery_id,
    max(d.delivery_date) AS shipped_on,
    count(DISTINCT d.lot_number) AS lot_count,
    (max(d.delivery_date - request_date) FILTER (year(request_date) >= 1900))::INT AS days_after_request,
    (max(d.delivery_date - promise_date) FILTER (year(promise_date) >= 1900))::INT AS days_after_promise,
    sha256(line_id || '||' || d.delivery_id || '||' || source_system) AS shipping_key,
    sha256(line_id || '||' || source_system) AS line_key
FROM lines, unnest(deliveries) AS entries(d)
WHERE d.delivery_id IS NOT NULL
GROUP BY ALL

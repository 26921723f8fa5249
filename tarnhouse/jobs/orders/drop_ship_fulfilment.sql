WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), drop_ships AS (
    SELECT
        *,
        max(CASE
            WHEN year(promise_date) >= 1900 THEN promise_date WHEN year(request_date) >= 1900 THEN request_date
        END) OVER of_order AS due,
        max(len(list_filter(holds, lambda h: h.released IS NOT TRUE))) OVER of_order AS most_holds
    FROM lines
    WHERE booked_flag = 'Y' AND channel = 'DS'
        AND coalesce(upper(status), '') NOT IN ('CLOSED', 'SHIPPED', 'CANCELLED')
    WINDOW of_order AS (PARTITION BY source_system, order_id)
)
SELECT
    source_system, order_id, line_id, item_code,
    due + CASE dayname(due) WHEN 'Saturday' THEN 2 WHEN 'Sunday' THEN 1 ELSE 0 END AS fulfil_on,
    DATE '2024-06-12' AS sent_on
FROM drop_ships
WHERE due IS NOT NULL AND coalesce(most_holds, 0) = 0

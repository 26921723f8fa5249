WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), own_sizes AS (
    SELECT item_code, rate.uom, max(rate.pieces) AS own_size
    FROM product_master, unnest(uom_rates) AS entries(rate)
    WHERE rate.pieces > 0
    GROUP BY ALL
), global_sizes AS (
    SELECT key_value AS uom, max(nvalue) AS global_size
    FROM control_rows
    WHERE active_flg AND table_id = 'UOM' AND nvalue > 0
    GROUP BY ALL
), outgoing AS (
    SELECT *, quantity * coalesce(own_size, global_size)::DOUBLE AS line_pieces
    FROM lines LEFT JOIN own_sizes USING (item_code, uom) LEFT JOIN global_sizes USING (uom)
    WHERE coalesce(quantity, 0) >= 0
), shipped AS (
    SELECT
        line_id, source_system, warehouse, request_date, promise_date, line_pieces,
        max(d.delivery_date) AS shipped_on
    FROM outgoing, unnest(deliveries) AS entries(d)
    WHERE d.delivery_date IS NOT NULL
    GROUP BY ALL
), measured AS (
    SELECT *, 'request' AS due_by, request_date AS due FROM shipped
    UNION ALL
    SELECT *, 'promise', promise_date FROM shipped
)
SELECT
    source_system, warehouse, date_trunc('month', shipped_on)::DATE AS ship_month, due_by,
    count(*) AS line_count,
    count(*) FILTER (shipped_on <= due) AS on_time,
    count(*) FILTER (shipped_on <= due + 2) AS within_2_days,
    count(*) FILTER (shipped_on <= due + 5) AS within_5_days,
    count(*) FILTER (shipped_on <= due + 10) AS within_10_days,
    coalesce(sum(line_pieces), 0) AS pieces,
    coalesce(sum(line_pieces) FILTER (shipped_on <= due), 0) AS on_time_pieces,
    count(*) FILTER (shipped_on <= due) / count(*) AS on_time_share
FROM measured
WHERE year(due) >= 1900
GROUP BY ALL

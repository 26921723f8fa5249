WITH cells AS (
    SELECT column_name, cell FROM order_extracts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        source_system, item_code, warehouse, channel, order_type, status, booked_flag, customer_po, uom, currency
    ))
)
SELECT
    described.column_name,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS empty_count,
    count(DISTINCT cell) AS distinct_count
FROM (DESCRIBE order_extracts) described
LEFT JOIN cells ON cells.column_name = described.column_name
WHERE column_type = 'VARCHAR'
GROUP BY ALL

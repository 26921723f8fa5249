WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), active AS (
    SELECT line_id, source_system, order_id, h.hold_name, h.changed_at
    FROM lines, unnest(holds) AS entries(h)
    WHERE h.released IS NOT TRUE AND h.hold_name IS NOT NULL
), per_line AS (
    SELECT line_id, count(*) AS entries, first(hold_name ORDER BY changed_at DESC NULLS LAST, hold_name) AS line_hold
    FROM active
    GROUP BY ALL
), per_order AS (
    SELECT source_system, order_id, hold_name AS order_hold, changed_at AS order_hold_at
    FROM active
    QUALIFY row_number() OVER (PARTITION BY source_system, order_id ORDER BY changed_at DESC NULLS LAST, hold_name) = 1
)
SELECT line_id, order_id, coalesce(entries, 0)::INT AS active_holds, line_hold, order_hold, order_hold_at
FROM lines
JOIN per_order USING (source_system, order_id)
LEFT JOIN per_line USING (line_id)

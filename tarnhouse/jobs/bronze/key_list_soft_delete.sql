WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), listed AS (
    SELECT DISTINCT line_id, source_system, extract_no AS run
    FROM order_supplements
    WHERE row_kind = 'LINE_KEY' AND line_id IS NOT NULL AND extract_no IS NOT NULL AND source_system IS NOT NULL
), missed AS (
    SELECT line_id, min(run) AS deleted_in
    FROM lines
    JOIN (SELECT DISTINCT source_system, run FROM listed) USING (source_system)
    ANTI JOIN listed USING (line_id, source_system, run)
    WHERE run >= extract_no
    GROUP BY line_id
)
SELECT line_id, source_system, extract_no, status, quantity, amount, deleted_in IS NOT NULL AS deleted, deleted_in
FROM lines LEFT JOIN missed USING (line_id)

WITH runs AS (
    SELECT DISTINCT extract_no AS run FROM order_extracts
), offered AS (
    SELECT line_id, source_system, extract_no, status, quantity, updated_at, run
    FROM order_extracts JOIN runs ON extract_no <= run
    QUALIFY row_number() OVER (PARTITION BY run, line_id ORDER BY extract_no DESC) = 1
), watermarks AS (
    -- A row that is missed is older than the watermark, so it wouldn't have raised it.
    SELECT source_system, run, max(max(updated_at)) OVER (
        PARTITION BY source_system ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS watermark
    FROM offered
    GROUP BY source_system, run
)
SELECT line_id, source_system, extract_no, status, quantity, updated_at, run AS last_run
FROM offered JOIN watermarks USING (source_system, run)
WHERE watermark IS NULL OR updated_at >= watermark - INTERVAL 30 DAY
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY run DESC) = 1

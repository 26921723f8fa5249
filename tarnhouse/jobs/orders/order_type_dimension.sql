WITH used AS (
    SELECT
        source_system, order_type,
        max(ordered_at)::DATE AS last_used,
        count(*) FILTER (amount > 0) AS charged,
        count(*) FILTER (amount < 0) AS refunded,
        count(*) FILTER (amount = 0) AS free
    FROM order_extracts
    WHERE order_type IS NOT NULL
    GROUP BY ALL
)
SELECT
    sha256(order_type || '||' || source_system) AS order_type_key, source_system, order_type, last_used,
    CASE greatest(charged, refunded, free) WHEN charged THEN 'Sale' WHEN refunded THEN 'Refund' ELSE 'No charge' END
        AS category,
    category = 'Sale' AS is_sale
FROM used
UNION ALL
SELECT '0', 'DEFAULT', 'Unknown', DATE '1900-01-01', 'Unknown', NULL

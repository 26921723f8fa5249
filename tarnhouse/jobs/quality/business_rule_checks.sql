WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), counted AS (
    SELECT
        source_system,
        count(*) FILTER (invoice_date < ordered_at::DATE) AS invoice_before_order,
        count(*) FILTER (request_date < ordered_at::DATE) AS request_before_order,
        count(*) FILTER (upper(status) = 'CLOSED' AND invoice_date IS NULL) AS closed_without_invoice,
        count(*) FILTER (coalesce(spot_rate, 0) <= 0) AS rate_not_positive,
        (max(updated_at)::DATE < DATE '2024-06-05')::BIGINT AS stale_source
    FROM lines
    GROUP BY ALL
)
SELECT source_system, name AS rule_name, value AS violations, value = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (source_system)))

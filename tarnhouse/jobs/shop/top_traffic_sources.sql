WITH sources AS (
    SELECT
        traffic_source,
        round(sum(ecommerce.purchase_revenue_in_usd::DECIMAL(32, 8)), 2)::DOUBLE AS total_rev,
        round(avg(ecommerce.purchase_revenue_in_usd)::DECIMAL(32, 8), 2)::DOUBLE AS avg_rev
    FROM web_events
    WHERE isfinite(ecommerce.purchase_revenue_in_usd)
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY total_rev DESC, traffic_source NULLS LAST))::INT AS place, *
FROM sources
QUALIFY place <= 3

WITH pairs AS (
    SELECT
        item_code, origin, site.warehouse,
        bool_or(site.make_buy = 'Make') AS made,
        max(site.lead_days) FILTER (site.make_buy = 'Make') AS make_days,
        min(site.exception_source) AS exception_source
    FROM product_master, unnest(sites) AS entries(site)
    WHERE site.warehouse IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(site.status = 'Inactive') IS NOT TRUE
), sourced AS (
    SELECT *, if(made, warehouse, coalesce(exception_source, origin)) AS source_location FROM pairs
), routes AS (
    SELECT key_value AS source_location, cvalue AS warehouse, trunc(first(nvalue ORDER BY row_no)) AS transit
    FROM control_rows
    WHERE active_flg AND table_id = 'TRANSIT'
    GROUP BY ALL
)
SELECT
    item_code,
    warehouse,
    CASE
        WHEN made THEN 'make'
        WHEN exception_source IS NOT NULL THEN 'exception'
        WHEN origin IS NOT NULL THEN 'default'
        ELSE 'unsourced'
    END AS scenario,
    source_location,
    CASE
        WHEN made THEN make_days
        WHEN source_location IS NOT NULL
            THEN coalesce(transit, if(source_location LIKE 'DC%' AND warehouse LIKE 'DC%', 7, 222))
    END::BIGINT AS lead_days
FROM sourced LEFT JOIN routes USING (source_location, warehouse)

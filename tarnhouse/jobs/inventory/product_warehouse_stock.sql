WITH lots AS (
    SELECT DISTINCT * FROM inventory_lots WHERE deleted IS NOT TRUE QUALIFY snapshot_date = max(snapshot_date) OVER ()
), free AS (
    SELECT item_code, warehouse, sum(quantity) AS pieces FROM lots WHERE subinventory = 'AVAIL' GROUP BY ALL
), set_up AS (
    SELECT item_code, site.warehouse, std_uom, bool_and(site.status IS DISTINCT FROM 'Inactive') AS active
    FROM product_master, unnest(sites) AS entries(site)
    WHERE site.warehouse IS NOT NULL
    GROUP BY ALL
)
SELECT
    'site-' || row_number() OVER (ORDER BY sha256(item_code || '||' || warehouse || '||SITE')) AS site_key,
    set_up.*,
    coalesce(pieces, 0) / if(std_uom = 'PR', 2, 1) AS available
FROM set_up LEFT JOIN free USING (item_code, warehouse)

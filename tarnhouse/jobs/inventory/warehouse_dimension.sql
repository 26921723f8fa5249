WITH sites AS (
    SELECT * FROM org_master
    WHERE row_kind = 'WAREHOUSE' AND source_system IS NOT NULL AND warehouse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, warehouse ORDER BY row_no DESC) = 1
), regions AS (
    SELECT key_value AS sales_region, cvalue
    FROM control_rows
    WHERE active_flg AND table_id = 'REGIONS'
    QUALIFY row_number() OVER (PARTITION BY key_value ORDER BY row_no) = 1
)
SELECT
    sha256(warehouse || '||' || source_system) AS warehouse_key,
    source_system,
    warehouse,
    coalesce(nullif(trim(warehouse_name, ' '), ''), 'Unknown') AS warehouse_name,
    coalesce(nullif(trim(legal_entity, ' '), ''), 'Unknown') AS legal_entity,
    coalesce(nullif(trim(cvalue, ' '), ''), 'Unknown') AS region,
    coalesce(DATE '2024-06-12' BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31'), false) AS is_active
FROM sites LEFT JOIN regions USING (sales_region)
UNION ALL
SELECT '0', 'DEFAULT', 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL

WITH identified AS (
    SELECT * FROM account_extracts WHERE source_system = 'CRM' AND account_id IS NOT NULL
), latest AS (
    SELECT account_id, parent_id, sales_region, nullif(nullif(trim(account_name, ' '), ''), 'null') AS account_name
    FROM identified
    WHERE extract_no = (SELECT max(extract_no) FROM identified)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_id DESC) = 1
), topmost AS (
    SELECT * FROM control_rows
    WHERE active_flg
    QUALIFY row_number() OVER (PARTITION BY table_id, key_value ORDER BY row_no) = 1
)
SELECT
    a.account_id,
    sha256(a.account_id || '||CRM') AS account_key,
    a.account_name,
    r.cvalue AS global_region,
    m.cvalue AS market_type,
    p.account_name AS parent_name
FROM latest a
LEFT JOIN latest p ON p.account_id = a.parent_id
LEFT JOIN topmost r ON r.table_id = 'REGIONS' AND r.key_value = a.sales_region
LEFT JOIN topmost m ON m.table_id = 'MARKET_TYPE' AND m.key_value = a.sales_region

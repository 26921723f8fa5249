WITH identified AS (
    SELECT * FROM account_extracts WHERE source_system = 'ERP1' AND account_id IS NOT NULL
), latest AS (
    SELECT
        account_id, extract_no,
        nullif(nullif(trim(COLUMNS('_number|_name|_type|_group|_flag|created_on'), ' '), ''), 'null')
    FROM identified
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY extract_no DESC, row_id DESC) = 1
), dated AS (
    SELECT *, try_cast(regexp_extract(created_on, '^\d{4}-\d\d-\d\d$') AS DATE) AS created FROM latest
)
SELECT
    sha256(account_id || '||ERP1') AS account_key,
    account_id,
    nullif(regexp_extract(account_number, '^(\d+)(\.\d+)?$', 1), '') AS account_number,
    account_name,
    CASE WHEN customer_type = 'I' THEN 'Internal' ELSE 'External' END AS customer_type,
    coalesce(forecast_group, 'Other') AS forecast_group,
    coalesce(ecommerce_flag = 'YES', false) AS ecommerce,
    CASE WHEN year(created) >= 1900 THEN created END AS created_on,
    extract_no < (SELECT max(extract_no) FROM identified) AS deleted
FROM dated
UNION ALL
SELECT '0', NULL, 'unknown', 'unknown', 'unknown', 'unknown', NULL, DATE '1900-01-01', false

WITH latest AS (
    SELECT
        source_system, account_id,
        extract_no < max(extract_no) OVER (PARTITION BY source_system) AS deleted,
        nullif(nullif(trim(COLUMNS('account_name|country|created_on'), ' '), ''), 'null')
    FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, account_id ORDER BY extract_no DESC, row_id DESC) = 1
), dated AS (
    SELECT *, CASE
        WHEN created_on SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(created_on, '%Y-%m-%d')
        WHEN created_on SIMILAR TO '\d\d-\d\d-\d{4}' THEN try_strptime(created_on, '%d-%m-%Y')
        WHEN created_on SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(created_on, '%m/%d/%Y')
    END::DATE AS created
    FROM latest
)
SELECT
    sha256(account_id || '||' || source_system) AS account_key,
    source_system,
    account_id,
    account_name,
    coalesce((
        SELECT cvalue FROM control_rows
        WHERE active_flg AND table_id = 'COUNTRY_' || source_system AND key_value = dated.country
        ORDER BY row_no LIMIT 1
    ), dated.country) AS country,
    CASE WHEN year(created) >= 1900 THEN created END AS created_on,
    deleted
FROM dated
UNION ALL
SELECT '0', 'DEFAULT', NULL, 'unknown', 'unknown', DATE '1900-01-01', false

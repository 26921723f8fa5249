WITH accounts AS (
    SELECT * FROM account_extracts
    WHERE source_system = 'CRM' AND account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_id DESC) = 1
), spellings AS (
    SELECT key_value, cvalue
    FROM control_rows
    WHERE active_flg AND table_id = 'COUNTRY_CRM'
    QUALIFY row_number() OVER (PARTITION BY key_value ORDER BY row_no) = 1
)
SELECT
    sha256(account_id || '||CRM') AS company_key,
    account_id,
    upper(ltrim(account_name, '?')) AS company_name,
    coalesce(cvalue, country, 'Unknown') AS country
FROM accounts LEFT JOIN spellings ON key_value = country
WHERE ltrim(account_name, '?') <> ''
UNION ALL
SELECT '0', NULL, 'Unknown', 'Unknown'

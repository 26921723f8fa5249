WITH first_seen AS (
    SELECT
        sha256(account_id || '||' || source_system) AS key_hash,
        lower(source_system) AS source,
        account_id || '|' || source_system AS nk,
        min(extract_no) AS extract_no
    FROM account_extracts
    WHERE account_id IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY extract_no, key_hash) AS id FROM first_seen
)
SELECT key_hash, id, source, source || '-' || id AS map_key, nk FROM numbered
UNION ALL
SELECT '0', 0, 'default', '0', '0'

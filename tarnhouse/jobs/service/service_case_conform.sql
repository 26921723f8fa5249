WITH latest AS (
    SELECT * FROM service_records
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_system, record_id ORDER BY modified_at DESC NULLS LAST, row_id DESC
    ) = 1
), live AS (
    SELECT * FROM latest WHERE deleted IS NOT TRUE
), accounts AS (
    SELECT * FROM account_extracts
    WHERE source_system = 'CRM'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_id DESC) = 1
)
SELECT
    sha256(r.record_id || '||' || r.source_system) AS record_key,
    coalesce(sha256(parent.record_id || '||' || parent.source_system), '0') AS parent_key,
    coalesce(sha256(r.account_id || '||CRM'), '0') AS account_key,
    coalesce(sha256(r.item_code || '||ERP1'), '0') AS item_key,
    r.record_kind, r.source_system, r.record_id,
    coalesce(nullif(trim(account_name, ' '), ''), 'Unknown') AS account_name,
    coalesce(
        nullif(upper(nullif(nullif(trim(r.sales_region, ' '), ''), 'null')), 'ALL'),
        nullif(upper(nullif(nullif(trim(a.sales_region, ' '), ''), 'null')), 'ALL'),
        'Unknown'
    ) AS sales_region,
    coalesce(nullif(trim(r.category, ' '), ''), 'Unknown') AS category,
    CASE
        WHEN ltrim(r.status, ' ') ILIKE 'closed%' THEN 'Closed'
        WHEN ltrim(r.status, ' ') ILIKE 'cancelled%' THEN 'Cancelled'
        ELSE 'Open'
    END AS state,
    r.created_at::DATE AS created_on,
    round((r.amount / rate.nvalue)::DECIMAL(30, 9), 2)::DECIMAL(24, 2) AS amount_usd,
    r.modified_at
FROM live AS r
LEFT JOIN live AS parent ON parent.source_system = r.parent_source AND parent.record_id = r.parent_id
LEFT JOIN accounts AS a ON a.account_id = r.account_id
LEFT JOIN control_rows AS rate
    ON rate.active_flg AND rate.table_id = 'CRM_RATE' AND rate.nvalue > 0 AND rate.key_value = r.currency
    AND r.created_at::DATE BETWEEN rate.valid_from AND rate.valid_to
WHERE r.record_kind IN ('CASE', 'COMPLAINT', 'DEFECT', 'CREDIT_NOTE', 'LOST_BUSINESS')
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY rate.row_no) = 1

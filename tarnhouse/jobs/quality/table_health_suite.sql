WITH marked AS (
    SELECT *, extract_no = max(extract_no) OVER (PARTITION BY source_system) AS latest FROM account_extracts
), figures AS (
    SELECT
        source_system,
        count(*) FILTER (latest) AS delivered,
        count(account_id) FILTER (latest) AS keyed,
        count(DISTINCT account_id) FILTER (latest) AS live,
        count(DISTINCT account_id) AS known,
        if(known = 0, 0, round_even(100 * (known - live) / known, 0))::BIGINT AS gone
    FROM marked
    GROUP BY source_system
)
SELECT source_system, 'not_empty' AS check_name, delivered AS observed, delivered > 0 AS passed FROM figures
UNION ALL SELECT source_system, 'key_not_null', delivered - keyed, delivered = keyed FROM figures
UNION ALL SELECT source_system, 'key_unique', keyed - live, keyed = live FROM figures
UNION ALL SELECT source_system, 'deleted_share', gone, gone <= 50 FROM figures
UNION ALL SELECT source_system, 'row_count', live, delivered <= 1.05 * live FROM figures

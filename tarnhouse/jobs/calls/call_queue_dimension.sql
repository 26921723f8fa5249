WITH records AS (
    SELECT DISTINCT
        sid, record_type, cstts, cetts, duration, deleted_record,
        nullif(nullif(nullif(COLUMNS('_id$|_name$|direction|ani|dnis|activity_type'), 'null'), 'NA'), 'na')
    FROM call_records
), named_queues AS (
    SELECT queue_id, upper(queue_name) AS queue_name
    FROM records
    WHERE queue_id IS NOT NULL AND queue_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY queue_id ORDER BY cstts DESC NULLS LAST, sid DESC) = 1
), queues AS (
    SELECT queue_id, queue_name, (
        SELECT cvalue FROM control_rows
        WHERE active_flg AND table_id = 'QUEUE_REGION' AND contains(queue_name, key_value)
        ORDER BY row_no LIMIT 1
    ) AS queue_region
    FROM named_queues
)
SELECT sha256(queue_id || '||CTI') AS queue_key, queue_id, queue_name, coalesce(queue_region, 'N/A') AS queue_region
FROM queues
UNION ALL
SELECT '0', 'Unknown', 'Unknown', 'Unknown'

WITH records AS (
    SELECT DISTINCT
        sid, record_type, cstts, cetts, duration, deleted_record,
        nullif(nullif(nullif(COLUMNS('_id$|_name$|direction|ani|dnis|activity_type'), 'null'), 'NA'), 'na')
    FROM call_records
)
SELECT
    sid,
    upper(r.activity_type) AS activity_type,
    coalesce(sha256(call_session_id || '||CTI'), '0') AS session_key,
    coalesce(sha256(agent_id || '||CTI'), '0') AS agent_key,
    coalesce(sha256(queue_id || '||CTI'), '0') AS queue_key,
    strftime(epoch_ms(cstts), '%Y%m%d')::INT AS date_id,
    CASE WHEN r.duration < 0 THEN 0 ELSE r.duration END AS duration,
    CASE WHEN upper(r.activity_type) = 'IDLE' THEN coalesce(code_name, 'Unknown') END AS idle_code,
    CASE WHEN upper(r.activity_type) = 'WRAPUP' THEN coalesce(code_name, 'Unknown') END AS wrapup_code
FROM records r
WHERE record_type = 'AAR' AND r.activity_type IS NOT NULL

WITH records AS (
    SELECT DISTINCT
        sid, record_type, cstts, cetts, duration, deleted_record,
        nullif(nullif(nullif(COLUMNS('_id$|_name$|direction|ani|dnis|activity_type'), 'null'), 'NA'), 'na')
    FROM call_records
), activities AS (
    SELECT call_session_id, agent_id, lower(activity_type) AS kind, greatest(duration, 0) AS ms
    FROM records
    WHERE record_type = 'AAR' AND duration IS NOT NULL
)
SELECT
    sid,
    sha256(sid || '||CTI') AS session_key,
    coalesce(sha256(s.agent_id || '||CTI'), '0') AS agent_key,
    coalesce(sha256(queue_id || '||CTI'), '0') AS queue_key,
    strftime(epoch_ms(cstts), '%Y%m%d')::INT AS date_id,
    coalesce(s.call_direction, 'Unknown') AS call_direction,
    (sum(ms) FILTER (kind = 'ringing'))::BIGINT AS ringing_ms,
    (sum(ms) FILTER (kind = 'talking'))::BIGINT AS talk_ms,
    (sum(ms) FILTER (kind = 'on-hold'))::BIGINT AS hold_ms,
    (sum(ms) FILTER (kind = 'wrapup'))::BIGINT AS wrapup_ms,
    (sum(ms) FILTER (kind = 'conference'))::BIGINT AS conference_ms,
    (sum(ms) FILTER (kind = 'consult-answer'))::BIGINT AS consult_answer_ms,
    (sum(ms) FILTER (kind = 'consult-request'))::BIGINT AS consult_request_ms,
    (sum(ms) FILTER (kind = 'notresponding'))::BIGINT AS notresponding_ms
FROM records s
LEFT JOIN activities a ON a.call_session_id = s.sid AND a.agent_id = s.agent_id
WHERE record_type = 'CSR'
GROUP BY ALL

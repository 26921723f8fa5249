WITH records AS (
    SELECT DISTINCT
        sid, record_type, cstts, cetts, duration, deleted_record,
        nullif(nullif(nullif(COLUMNS('_id$|_name$|direction|ani|dnis|activity_type'), 'null'), 'NA'), 'na')
    FROM call_records
), digits AS (
    SELECT
        *,
        regexp_replace(ltrim(ani, '0'), '\D', '', 'g') AS calling,
        regexp_replace(ltrim(dnis, '0'), '\D', '', 'g') AS called
    FROM records
)
SELECT
    sid,
    record_type,
    to_timestamp(floor(cstts / 1000)) AS started_at,
    to_timestamp(floor(cetts / 1000)) AS ended_at,
    CASE WHEN duration < 0 THEN 0 ELSE duration END AS duration,
    replace(replace(agent_name, '?', ''), chr(65533), '') AS agent_name,
    CASE WHEN length(calling) >= 5 THEN calling END AS ani,
    CASE WHEN length(called) >= 5 THEN called END AS dnis
FROM digits

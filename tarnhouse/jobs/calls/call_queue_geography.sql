WITH places AS (
    SELECT
        row_no,
        array_to_string(regexp_extract_all(upper(key_value), '[\p{L}\p{N}]+'), ' ') AS place,
        CASE WHEN NOT regexp_matches(key_value, '^_.*_\n?$') THEN place END AS country,
        cvalue AS region
    FROM control_rows
    WHERE active_flg AND table_id = 'QUEUE_REGION'
), queues AS (
    SELECT sha256(queue_id || '||CTI') AS queue_key, queue_id, upper(queue_name) AS queue_name
    FROM call_records
    WHERE queue_id NOT IN ('null', 'NA', 'na') AND queue_name NOT IN ('null', 'NA', 'na')
    QUALIFY row_number() OVER (PARTITION BY queue_id ORDER BY cstts DESC NULLS LAST, sid DESC) = 1
)
SELECT queues.*, coalesce(country, 'N/A') AS country, coalesce(region, 'N/A') AS region
FROM queues LEFT JOIN places
    ON place <> ''
    AND contains(' ' || regexp_replace(queue_name, '[^\p{L}\p{N}]+', ' ', 'g') || ' ', ' ' || place || ' ')
QUALIFY row_number() OVER (PARTITION BY queue_id ORDER BY places.country IS NULL, row_no) = 1

WITH accounts AS (
    SELECT * FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, account_id ORDER BY row_id DESC) = 1
), calls AS (
    SELECT DISTINCT
        sid,
        CASE call_direction WHEN 'inbound' THEN ani WHEN 'outdial' THEN dnis END AS typed,
        ltrim(regexp_extract(regexp_replace(typed, '[^A-Za-z0-9]', '', 'g'), '\d+'), '0') AS called
    FROM call_records
    WHERE record_type = 'CSR' AND coalesce(deleted_record, 0) = 0 AND length(called) >= 5
), directory AS (
    SELECT account_id, ltrim(regexp_extract(regexp_replace(typed, '[^A-Za-z0-9]', '', 'g'), '\d+'), '0') AS listed
    FROM accounts, unnest(contacts) AS entries(c), unnest([c.phone, c.mobile]) AS numbers(typed)
    WHERE source_system = 'CRM' AND length(listed) >= 5
    QUALIFY row_number() OVER (PARTITION BY listed ORDER BY modified_at DESC NULLS LAST, account_id) = 1
), hits AS (
    SELECT sid, account_id, 1 AS match_rule FROM calls JOIN directory ON called = listed
    UNION ALL SELECT sid, account_id, 2 FROM calls JOIN directory ON called = listed[2:]
    UNION ALL SELECT sid, account_id, 3 FROM calls JOIN directory ON called = listed[3:]
    UNION ALL SELECT sid, account_id, 4 FROM calls JOIN directory ON called[3:] = listed
    UNION ALL
    SELECT sid, min(account_id), 5
    FROM calls JOIN directory ON contains(called, listed) OR contains(listed, called)
    WHERE length(called) > 7
    GROUP BY sid
    HAVING count(DISTINCT account_id) = 1
)
SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY sid ORDER BY match_rule, account_id) = 1

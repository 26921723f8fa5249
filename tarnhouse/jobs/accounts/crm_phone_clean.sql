WITH accounts AS (
    SELECT * FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, account_id ORDER BY row_id DESC) = 1
), digits AS (
    SELECT
        account_id, country, place,
        CASE WHEN country = 'United States' THEN 10 ELSE 5 END AS needed,
        ltrim(regexp_extract(regexp_replace(c.phone, '[^A-Za-z0-9]', '', 'g'), '\d+'), '0') AS p,
        ltrim(regexp_extract(regexp_replace(c.mobile, '[^A-Za-z0-9]', '', 'g'), '\d+'), '0') AS m
    FROM accounts, unnest(contacts) WITH ORDINALITY AS entries(c, place)
    WHERE source_system = 'CRM'
)
SELECT
    account_id,
    place::INT AS contact_no,
    CASE
        WHEN length(p) < needed THEN NULL
        WHEN country = 'Brazil' AND p LIKE '55%' THEN p[:12]
        WHEN country = 'Brazil' AND length(p) = 10 THEN '55' || p
        ELSE p
    END AS phone,
    CASE WHEN length(m) < needed THEN NULL WHEN country = 'Brazil' AND m LIKE '55%' THEN m[:13] ELSE m END AS mobile
FROM digits

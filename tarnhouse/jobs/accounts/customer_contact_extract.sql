WITH identified AS (
    SELECT * FROM account_extracts WHERE source_system = 'ERP1' AND account_id IS NOT NULL
), latest AS (
    SELECT * FROM identified
    WHERE extract_no = (SELECT max(extract_no) FROM identified)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_id DESC) = 1
), best AS (
    SELECT account_id, c.contact_id, c.email, c.phone, count(*) OVER (PARTITION BY account_id) AS candidates
    FROM latest, unnest(contacts) WITH ORDINALITY AS entries(c, place)
    WHERE c.contact_role = 'ACK' AND coalesce(c.status, 'A') = 'A'
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY c.created_at NULLS LAST, c.contact_id NULLS LAST, place
    ) = 1
)
SELECT
    account_id, trim(account_name, ' ') AS account_name, contact_id, email, phone,
    coalesce(candidates, 0)::INT AS candidates
FROM latest LEFT JOIN best USING (account_id)
WHERE status = 'A'

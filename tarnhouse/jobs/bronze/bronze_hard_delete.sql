WITH loads AS (
    SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY extract_no DESC) AS loads_ago
    FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, account_id, extract_no ORDER BY row_id DESC) = 1
), unbroken AS (
    -- The loads of an account since it was last missing, up to and including its source's last one.
    SELECT * FROM loads
    QUALIFY row_number() OVER (PARTITION BY source_system, account_id ORDER BY extract_no DESC) = loads_ago
)
SELECT
    source_system, account_id, trim(account_name, ' ') AS account_name, trim(status, ' ') AS status,
    min(extract_no) OVER (PARTITION BY source_system, account_id) AS inserted_in
FROM unbroken
QUALIFY loads_ago = 1

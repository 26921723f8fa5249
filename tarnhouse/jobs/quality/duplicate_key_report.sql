SELECT
    row_id, source_system, extract_no, account_id,
    count(*) OVER same_key AS copies,
    row_id = max(row_id) OVER same_key AS kept,
    count(DISTINCT row(account_name, status)) OVER same_key > 1 AS conflicting
FROM account_extracts
WINDOW same_key AS (PARTITION BY source_system, extract_no, account_id)
QUALIFY copies > 1

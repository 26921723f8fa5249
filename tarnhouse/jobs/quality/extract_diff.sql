SELECT
    source_system, account_id, account_name, status,
    count(*) FILTER (extract_no = (SELECT min(extract_no) FROM account_extracts)) AS left_count,
    count(*) FILTER (extract_no = (SELECT max(extract_no) FROM account_extracts)) AS right_count
FROM account_extracts
GROUP BY ALL
HAVING left_count <> right_count

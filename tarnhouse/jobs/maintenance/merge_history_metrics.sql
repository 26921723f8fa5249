WITH versions AS (
    SELECT extract_no, line_id, row(*COLUMNS(* EXCLUDE (extract_no))) AS content, count(*) AS copies
    FROM order_extracts
    GROUP BY ALL
), compared AS (
    SELECT *, lag(content) OVER (PARTITION BY line_id ORDER BY extract_no) AS stored FROM versions
), counted AS (
    SELECT
        extract_no,
        sum(copies)::BIGINT AS raw_rows,
        count(*) AS source_rows,
        count(*) FILTER (stored IS NULL) AS rows_inserted,
        count(*) FILTER (stored IS NOT NULL AND stored IS DISTINCT FROM content) AS rows_updated,
        count(*) FILTER (stored IS NOT DISTINCT FROM content) AS rows_unchanged
    FROM compared
    GROUP BY ALL
)
SELECT *, (sum(rows_inserted) OVER (ORDER BY extract_no))::BIGINT AS rows_after FROM counted

WITH lines AS (
    SELECT * FROM order_extracts QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extract_no DESC) = 1
), known AS (
    SELECT source_system, account_id, bool_or(extract_no = 1) AS from_start FROM account_extracts GROUP BY ALL
)
SELECT
    line_id,
    CASE WHEN from_start IS NULL THEN '0' ELSE sha256(account_id || '||' || source_system) END AS account_key,
    CASE WHEN from_start THEN 'keyed' WHEN NOT from_start THEN 'repaired' ELSE 'unknown' END AS outcome
FROM lines LEFT JOIN known USING (source_system, account_id)

WITH accounts AS (
    SELECT * FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY extract_no, source_system, account_id ORDER BY row_id DESC) = 1
), cells AS (
    SELECT extract_no, source_system, account_id, column_name, cell
    FROM accounts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        account_number, account_name, customer_type, status, forecast_group, ecommerce_flag, sales_region, country,
        created_on
    ))
)
SELECT
    source_system, account_id, column_name,
    earlier.cell AS left_value, later.cell AS right_value,
    length(earlier.cell)::INT AS left_length, length(later.cell)::INT AS right_length
FROM cells earlier JOIN cells later USING (source_system, account_id, column_name)
WHERE earlier.extract_no = (SELECT min(extract_no) FROM account_extracts)
    AND later.extract_no = (SELECT max(extract_no) FROM account_extracts)
    AND earlier.cell IS DISTINCT FROM later.cell

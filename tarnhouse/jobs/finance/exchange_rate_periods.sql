WITH entries AS (
    SELECT row_no, table_id[4:] AS rate_type, key_value AS currency, nvalue AS rate, CASE
        WHEN table_id = 'FX_DAILY' AND cvalue SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(cvalue AS DATE)
        WHEN table_id = 'FX_AVERAGE' AND cvalue SIMILAR TO '\d{4}-\d\d' THEN try_cast(cvalue || '-01' AS DATE)
        WHEN table_id = 'FX_BUDGET' AND cvalue SIMILAR TO '\d\d' THEN make_date(1999 + cvalue::INT, 7, 1)
    END AS start_date
    FROM control_rows
    WHERE active_flg AND key_value IS NOT NULL AND nvalue > 0
)
SELECT
    rate_type,
    currency,
    start_date,
    CASE rate_type
        WHEN 'DAILY' THEN start_date
        WHEN 'AVERAGE' THEN last_day(start_date)
        ELSE make_date(year(start_date) + 1, 6, 30)
    END AS end_date,
    rate,
    concat_ws('-', rate_type, currency, 'USD', start_date) AS fx_id
FROM entries
WHERE start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rate_type, currency, start_date ORDER BY row_no) = 1

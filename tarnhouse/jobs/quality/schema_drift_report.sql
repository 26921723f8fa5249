WITH declared(column_name, expected_type) AS (
    VALUES ('claim_id', 'bigint'), ('distributor', 'string'), ('postal_code', 'int'), ('invoiced_on', 'date'),
        ('quantity', 'int'), ('amount', 'decimal(18,2)'), ('currency', 'string')
), actual AS (
    SELECT column_name, replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS actual_type
    FROM (DESCRIBE pos_claims)
), misfits AS (
    SELECT
        count(*) FILTER (postal_code NOT SIMILAR TO ' *\d{1,9} *') AS postal_code,
        count(invoiced_on) - count(try_cast(regexp_extract(invoiced_on, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE))
            AS invoiced_on,
        count(*) FILTER (amount NOT SIMILAR TO ' *-?\d{1,16}(\.\d\d?)? *') AS amount
    FROM pos_claims
)
SELECT
    column_name, expected_type, actual_type,
    CASE
        WHEN actual_type IS NULL THEN 'missing'
        WHEN expected_type IS NULL THEN 'extra'
        WHEN expected_type = actual_type THEN 'match'
        ELSE 'type_differs'
    END AS status,
    coalesce(bad, 0) AS bad_values
FROM declared
FULL JOIN actual USING (column_name)
LEFT JOIN (UNPIVOT misfits ON COLUMNS(*) INTO NAME column_name VALUE bad) USING (column_name)

WITH claims AS (
    SELECT DISTINCT *, translate(amount, '$, ', '') AS bare, CASE
        WHEN invoiced_on SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(invoiced_on, '%Y-%m-%d')
        WHEN invoiced_on SIMILAR TO '\d\d/\d\d/\d{4}' THEN try_strptime(invoiced_on, '%m/%d/%Y')
        WHEN invoiced_on SIMILAR TO '\d\d-\d\d-\d{4}' THEN try_strptime(invoiced_on, '%d-%m-%Y')
        WHEN invoiced_on SIMILAR TO '\d{8}' THEN try_strptime(invoiced_on, '%Y%m%d')
    END::DATE AS invoice_date
    FROM pos_claims
), codes AS (
    SELECT item_code, entry.* FROM product_master, unnest(aliases) AS entries(entry)
)
SELECT
    claim_id, claims.distributor, invoice_date, coalesce(codes.item_code, 'unknown') AS item_code, quantity,
    CASE
        WHEN bare SIMILAR TO '-?\d+(\.\d\d?)?' THEN try_cast(bare AS DECIMAL(18, 2))
        WHEN bare SIMILAR TO '\(\d+(\.\d\d?)?\)' THEN -try_cast(trim(bare, '()') AS DECIMAL(18, 2))
    END AS amount
FROM claims
LEFT JOIN codes
    ON codes.distributor = claims.distributor
    AND upper(trim(code, ' ')) = upper(trim(distributor_item, ' '))
    AND invoice_date BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY valid_from DESC, codes.item_code) = 1

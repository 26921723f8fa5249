WITH current_codes AS (
    SELECT a.distributor, upper(trim(a.code, ' ')) AS distributor_item, item_code, max(a.valid_from) AS valid_from
    FROM product_master, unnest(aliases) AS entries(a)
    WHERE a.distributor IS NOT NULL AND a.code IS NOT NULL
        AND a.valid_from <= DATE '2024-06-12' AND (a.valid_to IS NULL OR a.valid_to >= DATE '2024-06-12')
    GROUP BY ALL
)
SELECT
    *, row_number() OVER (PARTITION BY distributor, distributor_item ORDER BY valid_from DESC, item_code) AS preference
FROM current_codes

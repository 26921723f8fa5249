WITH replacements AS (
    SELECT item_code AS predecessor, s.kind, s.warehouse, s.successor, description, min(s.valid_from) AS valid_from
    FROM product_master, unnest(successors) AS entries(s)
    WHERE s.successor <> 'N/A'
    GROUP BY ALL
)
SELECT
    replacements.*,
    coalesce(valid_from <= DATE '2024-06-12', false) AS in_force,
    CASE
        WHEN successor = 'dis' THEN 'discontinued' WHEN item_code IS NULL THEN 'not in master' ELSE 'replaced'
    END AS outcome,
    product_master.description AS successor_description
FROM replacements LEFT JOIN product_master ON item_code = successor

WITH RECURSIVE links AS (
    SELECT item_code AS code, min(entry.successor) AS next_code
    FROM product_master, unnest(successors) AS entries(entry)
    WHERE entry.valid_from <= DATE '2024-06-12' AND entry.successor NOT IN ('dis', 'N/A')
    GROUP BY ALL
), walks AS (
    SELECT item_code, item_code AS code, [item_code] AS path FROM product_master
    UNION ALL
    SELECT item_code, next_code, list_append(path, next_code)
    FROM walks JOIN links USING (code)
    WHERE NOT list_contains(path, next_code)
), ends AS (
    SELECT * FROM walks ANTI JOIN links USING (code)
)
SELECT item_code, code AS final_item, (len(path) - 1)::INT AS hops, code IS NULL AS cyclic
FROM product_master LEFT JOIN ends USING (item_code)

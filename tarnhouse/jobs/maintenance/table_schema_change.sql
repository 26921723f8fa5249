SELECT
    item_code,
    item_type,
    'Active' AS lifecycle,
    coalesce(color, 'Unknown') AS color,
    try_cast(regexp_extract(size_code, '^ *(\d{1,9}) *$', 1) AS INT) AS size_no
FROM product_master

SELECT item_code, upper(name) AS attribute_name, trim(value, ' ') AS attribute_value
FROM (UNPIVOT product_master ON description, item_type, style, brand, color, size_code, std_uom, origin)
WHERE attribute_value <> ''

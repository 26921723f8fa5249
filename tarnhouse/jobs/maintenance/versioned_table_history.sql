SELECT
    version,
    device,
    count(*) AS row_count,
    coalesce(sum(len(cart_items)), 0)::BIGINT AS item_count,
    ((SELECT count(*) FROM (DESCRIBE web_events)) + (version > 0)::INT)::INT AS column_count
FROM web_events, unnest([0, 1, 2, 3]) AS versions(version)
WHERE version < 2 OR device IN ('Android', 'iOS')
GROUP BY version, device

WITH milestones AS (
    SELECT item_code, name, CASE
        WHEN value SIMILAR TO '\d\d-\d\d-\d{4}' THEN try_strptime(value, '%d-%m-%Y')
        WHEN value SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(value, '%m/%d/%Y')
    END::DATE AS reached
    FROM (UNPIVOT product_master ON created_on, approved_on, customs_on)
), items AS (
    SELECT
        item_code, style,
        max(reached) FILTER (name = 'created_on') AS created,
        max(reached) FILTER (name = 'approved_on') AS approved,
        max(reached) FILTER (name = 'customs_on') AS cleared
    FROM product_master LEFT JOIN milestones USING (item_code)
    GROUP BY ALL
), counted AS (
    SELECT *, [
        coalesce(sign(span[2] - span[1]) * len([
            d FOR d IN range(list_min(span), list_max(span), INTERVAL 1 DAY) IF isodow(d) <= 5
        ]), 0)::INT
        FOR span IN [[created, approved], [approved, cleared], [created, DATE '2024-06-13']]
    ] AS spans
    FROM items
)
SELECT
    item_code,
    spans[1] AS days_approval,
    spans[2] AS days_customs,
    spans[1] + spans[2] AS days_total,
    if(cleared IS NULL, spans[3], days_total) AS days_till_today,
    strftime(created, '%Y-%m') AS month_started,
    strftime(cleared, '%Y-%m') AS month_completed,
    nullif(count(style) OVER (PARTITION BY style), 0) AS style_items
FROM counted

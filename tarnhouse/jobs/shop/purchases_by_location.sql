WITH bought AS (
    SELECT
        geo.state, geo.city, user_id, ecommerce.total_item_quantity AS quantity,
        CASE WHEN isfinite(ecommerce.purchase_revenue_in_usd) THEN ecommerce.purchase_revenue_in_usd END AS revenue
    FROM web_events
    WHERE event_name = 'finalize'
)
SELECT
    state, city,
    if(grouping(city) = 1, 'state', 'city') AS grain,
    count(*) AS purchases,
    count(DISTINCT user_id) AS buyers,
    coalesce(sum(quantity), 0)::BIGINT AS item_quantity,
    avg(quantity) AS avg_quantity,
    trunc(coalesce(sum(revenue::DECIMAL(32, 8)), 0), 2)::DECIMAL(26, 2) AS revenue_usd
FROM bought
GROUP BY GROUPING SETS ((state, city), (state))

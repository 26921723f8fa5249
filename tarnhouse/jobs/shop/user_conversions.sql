WITH carts AS (
    SELECT user_id, count(DISTINCT item.item_id) AS items
    FROM web_events, unnest(cart_items) AS entries(item)
    GROUP BY ALL
), visits AS (
    SELECT user_id, max(event_timestamp) AS last_seen, bool_or(event_name = 'finalize') AS bought
    FROM web_events
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    user_id,
    make_timestamptz(last_seen) AS last_seen_at,
    coalesce(items, 0) AS cart_items,
    CASE WHEN bought THEN 'converted' WHEN items > 0 THEN 'abandoned' ELSE 'browsed' END AS outcome
FROM visits LEFT JOIN carts USING (user_id)

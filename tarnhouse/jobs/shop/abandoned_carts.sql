SELECT entry.item_id, count(DISTINCT user_id) AS abandoned_users
FROM web_events, unnest(cart_items) AS entries(entry)
WHERE entry.item_id IS NOT NULL
    AND user_id IS NOT NULL
    AND user_id NOT IN (SELECT user_id FROM web_events WHERE event_name = 'finalize' AND user_id IS NOT NULL)
GROUP BY ALL

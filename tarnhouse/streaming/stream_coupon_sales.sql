SELECT user_id, event_timestamp, entry.coupon, entry.item_id, entry.quantity, entry.item_revenue_in_usd
FROM web_events, unnest(cart_items) AS entries(entry)
WHERE event_name = 'finalize' AND entry.coupon IS NOT NULL

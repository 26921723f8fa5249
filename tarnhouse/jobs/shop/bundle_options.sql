WITH bought AS (
    SELECT user_id, string_split(entry.item_name, ' ') AS words
    FROM web_events, unnest(cart_items) AS entries(entry)
    WHERE event_name = 'finalize' AND user_id IS NOT NULL
), chosen AS (
    SELECT user_id, words[2] AS size, words[1] AS quality FROM bought WHERE list_contains(words, 'Mattress')
    UNION ALL
    SELECT user_id, words[1], words[2] FROM bought WHERE list_contains(words, 'Pillow')
)
SELECT
    user_id,
    coalesce(string_agg(DISTINCT size, ',' ORDER BY size), '') AS size_options,
    coalesce(string_agg(DISTINCT quality, ',' ORDER BY quality), '') AS quality_options
FROM chosen
GROUP BY ALL

WITH bought AS (
    SELECT
        o_custkey,
        count(*) FILTER (year(o_orderdate) = 1997) AS earlier,
        count(*) FILTER (year(o_orderdate) = 1998) AS later
    FROM orders
    WHERE o_custkey IS NOT NULL AND year(o_orderdate) IN (1997, 1998)
    GROUP BY ALL
)
SELECT
    coalesce(c_custkey, o_custkey) AS custkey,
    CASE WHEN earlier = 0 THEN 'new' WHEN later = 0 THEN 'lost' WHEN later > 0 THEN 'kept' ELSE 'idle' END AS movement,
    coalesce(earlier, 0) AS orders_1997,
    coalesce(later, 0) AS orders_1998,
    c_custkey IS NOT NULL AS in_master,
    c_name
FROM bought FULL JOIN customer ON c_custkey = o_custkey

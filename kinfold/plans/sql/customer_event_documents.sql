WITH upserts AS (
    SELECT *, row_number() OVER (ORDER BY ts NULLS FIRST, event_id, user_id, event_type NULLS FIRST,
        value NULLS FIRST) AS n
    FROM events
    WHERE user_id IS NOT NULL
),
marked AS (
    SELECT *, n = max(n) OVER (PARTITION BY event_id) AS is_last, max(if(enters, n, NULL))
        OVER (PARTITION BY event_id) AS pos
    FROM (SELECT *, user_id IS DISTINCT FROM lag(user_id)
        OVER (PARTITION BY event_id ORDER BY n) AS enters FROM upserts)
)
SELECT c_custkey, struct_pack(c_name, c_nationkey, c_acctbal, c_mktsegment) AS parent,
    coalesce(list(struct_pack(event_id, ts, event_type, value) ORDER BY pos) FILTER (is_last), []) AS children
FROM customer JOIN marked ON user_id = c_custkey
GROUP BY ALL

SELECT c_custkey, c_name, coalesce(o.list, []) AS order_list, coalesce(e.list, []) AS event_list
FROM customer
LEFT JOIN (
    SELECT o_custkey, list(struct_pack(o_orderkey, o_orderstatus, o_totalprice) ORDER BY o_orderkey) AS list
    FROM orders
    GROUP BY o_custkey
) AS o ON o_custkey = c_custkey
LEFT JOIN (
    SELECT user_id, list(struct_pack(event_id, ts, event_type) ORDER BY event_id) AS list
    FROM (FROM events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts DESC, user_id DESC,
        event_type DESC) = 1)
    GROUP BY user_id
) AS e ON user_id = c_custkey
WHERE o.list IS NOT NULL OR e.list IS NOT NULL

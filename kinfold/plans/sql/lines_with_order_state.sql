SELECT l.seq, l.key AS line_id, order_id, o.seq AS order_seq,
    CASE WHEN o.op IS NULL THEN 'absent' WHEN o.op = 'UPSERT' THEN 'live' ELSE 'deleted' END AS order_state,
    o.image.orderstatus
FROM (SELECT seq, key, coalesce(image.order_id, previous_order) AS order_id FROM line_logs WHERE history = 'feeds') AS l
ASOF LEFT JOIN feed_orders AS o ON o.key = l.order_id AND l.seq >= o.seq

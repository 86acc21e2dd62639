SELECT p.key AS line_id, order_id, p.seq,
    CASE o.op WHEN 'DELETE' THEN 'deleted' WHEN 'TOMBSTONE' THEN 'tombstoned' ELSE 'never_seen' END AS reason
FROM placed AS p LEFT JOIN last_orders AS o ON o.history = p.history AND o.key = p.order_id
WHERE p.history = 'feeds' AND p.image IS NOT NULL AND o.image IS NULL

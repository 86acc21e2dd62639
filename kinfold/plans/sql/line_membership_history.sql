SELECT key AS line_id, pos[2] AS from_seq, order_id, max(seq) FILTER (step = -1) AS to_seq,
    max(if(op = 'UPSERT', 'MOVE', op)) FILTER (step = -1) AS ended_by, count(image) AS upserts
FROM routed
WHERE history = 'feeds'
GROUP BY key, pos, order_id

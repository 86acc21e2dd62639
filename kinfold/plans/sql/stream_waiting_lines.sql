SELECT l.image.order_id, min(l.seq) AS first_line_seq, o.seq AS order_seq, count(DISTINCT l.key) AS waiting_lines,
    arg_min_null(l.changed_at, l.seq) AS waiting_since, o.changed_at AS arrived_at
FROM feed_lines AS l
LEFT JOIN (FROM feed_orders WHERE op = 'UPSERT' QUALIFY seq = min(seq) OVER (PARTITION BY key)) AS o
    ON o.key = l.image.order_id
WHERE l.op = 'UPSERT' AND (l.seq < o.seq) IS NOT FALSE
GROUP BY ALL

SELECT order_id, key AS line_id,
    if(max(seq) FILTER (image IS NOT NULL) = last_upsert, 'tombstoned', 'moved') AS cause,
    max(seq) FILTER (image IS NOT NULL) AS copy_seq,
    arg_max(image, seq).product AS product, arg_max(image, seq).price AS price, arg_max(image, seq).quantity AS quantity
FROM (SELECT *, max(seq) FILTER (op = 'UPSERT') OVER (PARTITION BY key) AS last_upsert FROM routed
    WHERE history = 'feeds')
GROUP BY order_id, key, last_upsert
HAVING copy_seq < max(seq) AND (copy_seq > max(seq) FILTER (op = 'DELETE')) IS NOT FALSE

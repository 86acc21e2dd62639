SELECT key AS line_id, coalesce(image.order_id, previous_order) AS order_id, seq, op = 'UPSERT' AS live,
    image.product, image.price, image.quantity
FROM line_logs
WHERE history = 'feeds' AND next_seq IS NULL AND order_id IS NOT NULL

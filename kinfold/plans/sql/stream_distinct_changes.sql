SELECT seq, key AS line_id, op, image.order_id, image.product, image.price, image.quantity
FROM line_logs
WHERE history = 'feeds' AND image IS DISTINCT FROM previous_image

SELECT seq, (changed_at AT TIME ZONE 'UTC')::DATE AS sent_date, key AS line_id, op,
    image.order_id, image.product, image.price, image.quantity
FROM line_logs
WHERE history = 'topics'

SELECT seq, order_id, key AS line_id, if(image IS NULL, 'REMOVE', 'PUT') AS action, image.product, image.price,
    image.quantity
FROM routed
WHERE history = 'feeds'

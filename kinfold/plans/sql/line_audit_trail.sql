SELECT seq, key AS line_id, op,
    previous_image::STRUCT(order_id BIGINT, product VARCHAR, price DOUBLE, quantity INT) AS before_row,
    image::STRUCT(order_id BIGINT, product VARCHAR, price DOUBLE, quantity INT) AS after_row,
    list_where(['order_id', 'product', 'price', 'quantity'], [
        previous_image.order_id IS DISTINCT FROM image.order_id,
        previous_image.product IS DISTINCT FROM image.product,
        previous_image.price IS DISTINCT FROM image.price,
        previous_image.quantity IS DISTINCT FROM image.quantity
    ]) AS changed_fields
FROM line_logs
WHERE history = 'feeds'

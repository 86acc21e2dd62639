SELECT seq,
    json_object('_class', 'shop.Id', 'id', key)::VARCHAR AS msg_key,
    CASE op WHEN 'DELETE' THEN json_object('_class', 'shop.Order', 'eventType', op)
        WHEN 'UPSERT' THEN json_object(
            '_class', 'shop.Order', 'eventType', op, 'id', key, 'ordernumber', image.ordernumber,
            'orderdate', floor(epoch_us(image.orderdate) * 0.001)::BIGINT, 'orderstatus', image.orderstatus
        ) END::VARCHAR AS msg_value
FROM feed_orders

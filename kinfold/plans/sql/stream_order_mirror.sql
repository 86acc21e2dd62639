SELECT key AS order_id, seq, image.ordernumber, image.orderdate, image.orderstatus
FROM last_orders
WHERE history = 'feeds' AND op = 'UPSERT'

SELECT key AS order_id, seq AS from_seq, lead(seq) OVER later AS to_seq,
    changed_at AS from_time, lead(changed_at) OVER later AS to_time, image.ordernumber, image.orderdate,
        image.orderstatus
FROM (FROM feed_orders QUALIFY image IS DISTINCT FROM lag(image) OVER (PARTITION BY key ORDER BY seq))
WINDOW later AS (PARTITION BY key ORDER BY seq)
QUALIFY op = 'UPSERT'

SELECT seq, op, has_payload, image.*
FROM (
    SELECT seq,
        CASE WHEN msg_value IS NULL THEN 'TOMBSTONE'
            WHEN value_root.lacks_payload THEN 'DELETE'
            WHEN value_payload.order_converts AND value_payload.event IN ('UPSERT', 'DELETE') THEN value_payload.event
            ELSE 'ERROR' END AS op,
        json_exists(value_root.body, '$.payload') IS TRUE AS has_payload,
        if(op = 'UPSERT', struct_update(value_payload.as_order, id := coalesce(value_payload.as_order.id, 0)),
            NULL) AS image
    FROM opened
    WHERE topic = 'order_topic'
)

SELECT seq, line_id, change AS op, previous_order_id, image.order_id, image.product, image.price, image.quantity
FROM (
    SELECT d.seq, key AS line_id, was.as_line.order_id AS previous_order_id,
        json_extract_string(value_payload.body, '$.op') AS code,
        CASE WHEN code = 'd' THEN 'DELETE'
            WHEN code IN ('c', 'r', 'u') AND now.line_converts AND now.as_line.order_id IS NOT NULL THEN 'UPSERT'
            ELSE 'ERROR' END AS change,
        if(change = 'UPSERT', now.as_line, NULL) AS image
    FROM decoded AS d
    LEFT JOIN bodies AS was ON was.topic = d.topic AND was.seq = d.seq AND was.path = 'value.payload.before'
    LEFT JOIN bodies AS now ON now.topic = d.topic AND now.seq = d.seq AND now.path = 'value.payload.after'
    WHERE d.topic = 'line_topic' AND key IS NOT NULL AND value_root.form = 'envelope'
        AND list_has_any(json_keys(value_payload.body), ['before', 'after'])
)

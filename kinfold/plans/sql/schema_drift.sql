SELECT topic, field_name,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END AS json_type,
    if(
        topic = 'order_topic',
        field_name IN ('id', 'ordernumber', 'orderdate', 'orderstatus'),
        field_name IN ('id', 'order_id', 'product', 'price', 'quantity')
    ) AS known,
    count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT topic, seq, unnest(json_keys(value_body.body)) AS field_name,
        unnest(json_type(value_body.body, '$.*')) AS kind
    FROM decoded
    WHERE topic IN ('order_topic', 'line_topic') AND reason IS NULL AND op = 'UPSERT'
)
WHERE field_name NOT IN ('_class', 'eventType')
GROUP BY ALL

-- Decoding of the raw topics. DuckDB's parser also takes repeated names, NaN and trailing commas,
-- which the jobs reject.
messages AS (
    SELECT *, try_cast(msg_key AS JSON) AS key_json, try_cast(msg_value AS JSON) AS value_json
    FROM (
        SELECT DISTINCT 'order_topic' AS topic, * FROM order_topic
        UNION ALL SELECT DISTINCT 'line_topic', * FROM line_topic
        UNION ALL SELECT DISTINCT 'tagged_topic', * FROM tagged_topic
        UNION ALL SELECT DISTINCT 'document_topic', * FROM document_topic
    )
),
-- Every place in a message that can hold a key or a row, if there is an object.
objects AS (
    SELECT topic, seq, path, json_extract(json_object('key', key_json, 'value', value_json), '$.' || path) AS body
    FROM (
        SELECT *, unnest(
            ['key', 'key.payload', 'value', 'value.payload', 'value.payload.before', 'value.payload.after',
                'value.parent']
            || ['value.children[' || i || ']' FOR i IN range(coalesce(json_array_length(value_json,
                '$.children'), 0)::INT)]
        ) AS path
        FROM messages
    )
    WHERE json_type(body) = 'OBJECT'
),
sent_fields AS (
    SELECT topic, seq, path, name,
        coalesce(json_type(body, '$.' || name), 'NULL') AS kind, json_extract_string(body, '$.' || name) AS text
    FROM (
        SELECT *, unnest(
            ['id', 'order_id', 'quantity', 'price', 'discount', 'orderdate', 'ordernumber', 'orderstatus', 'product']
        ) AS name
        FROM objects
    )
),
typed_fields AS (
    SELECT *,
        CASE WHEN kind = 'DOUBLE' THEN try_cast(trunc(text::DOUBLE) AS BIGINT)
            WHEN regexp_full_match(text, '-?[0-9]+') THEN try_cast(text AS BIGINT) END AS whole,
        CASE WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(text AS DOUBLE) END AS number,
        CASE WHEN kind IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN text END AS string,
        CASE WHEN whole BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamptz(whole * 1000)
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(text AS TIMESTAMPTZ)
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d{1,3})?)?')
                THEN try_cast(text AS TIMESTAMP) AT TIME ZONE 'UTC' END AS instant,
        kind <> 'NULL' AND CASE WHEN name IN ('id', 'order_id') THEN whole IS NULL
            WHEN name = 'quantity' THEN try_cast(whole AS INT) IS NULL
            WHEN name IN ('price', 'discount') THEN number IS NULL
            WHEN name = 'orderdate' THEN instant IS NULL
            ELSE string IS NULL END AS failed
    FROM sent_fields
),
bodies AS (
    SELECT *,
        json_extract_string(body, '$._class') AS tag,
        CASE WHEN json_exists(body, '$._class') THEN 'tagged'
            WHEN json_exists(body, '$.payload') THEN 'envelope' ELSE 'bare' END AS form,
        coalesce(json_type(body, '$.payload'), 'NULL') = 'NULL' AS lacks_payload,
        coalesce(json_extract_string(body, '$.eventType'), 'UPSERT') AS event,
        NOT list_has_any(failed, ['id', 'ordernumber', 'orderdate', 'orderstatus']) AS order_converts,
        NOT list_has_any(failed, ['id', 'order_id', 'product', 'price', 'quantity']) AS line_converts,
        NOT list_contains(failed, 'id') AND list_has_all(['id', '_class'], json_keys(body)) AS key_fits
    FROM objects JOIN (
        SELECT topic, seq, path,
            {
                'id': max(whole) FILTER (name = 'id'),
                'ordernumber': max(string) FILTER (name = 'ordernumber'),
                'orderdate': max(instant) FILTER (name = 'orderdate'),
                'orderstatus': max(string) FILTER (name = 'orderstatus')
            } AS as_order,
            {
                'id': max(whole) FILTER (name = 'id'),
                'order_id': max(whole) FILTER (name = 'order_id'),
                'product': max(string) FILTER (name = 'product'),
                'price': max(number) FILTER (name = 'price'),
                'quantity': try_cast(max(whole) FILTER (name = 'quantity') AS INT)
            } AS as_line,
            max(number) FILTER (name = 'discount') AS discount,
            coalesce(list(name) FILTER (failed), []) AS failed
        FROM typed_fields
        GROUP BY topic, seq, path
    ) USING (topic, seq, path)
),
-- Each message with the objects at the root and in the payload of its key and value; null where there is none.
opened AS (
    SELECT m.*, key_root, key_payload, value_root, value_payload,
        msg_value IS NULL OR json_type(value_json) IS NOT DISTINCT FROM 'NULL' AS is_tombstone,
        CASE m.topic WHEN 'order_topic' THEN 'shop.Order' WHEN 'line_topic' THEN 'shop.OrderLine'
            ELSE value_root.tag END AS type,
        if(key_root.form = 'envelope', key_payload, key_root) AS key_body,
        if(value_root.form = 'envelope', value_payload, value_root) AS value_body
    FROM messages AS m LEFT JOIN (
        SELECT topic, seq,
            first(b) FILTER (path = 'key') AS key_root,
            first(b) FILTER (path = 'key.payload') AS key_payload,
            first(b) FILTER (path = 'value') AS value_root,
            first(b) FILTER (path = 'value.payload') AS value_payload
        FROM bodies AS b
        GROUP BY topic, seq
    ) USING (topic, seq)
),
decoded AS (
    SELECT *,
        if(key_body.key_fits, key_body.as_line.id, NULL) AS key,
        CASE WHEN is_tombstone THEN 'TOMBSTONE'
            WHEN value_root.form = 'envelope' AND value_root.lacks_payload THEN 'DELETE'
            ELSE value_body.event END AS op,
        CASE WHEN key IS NULL THEN 'bad_key'
            WHEN op IS NULL THEN 'bad_json'
            WHEN value_root.form = 'tagged' AND value_root.tag IS DISTINCT FROM type THEN 'bad_tag'
            WHEN value_body.event NOT IN ('UPSERT', 'DELETE')
                OR NOT if(type = 'shop.Order', value_body.order_converts, value_body.line_converts) THEN 'bad_field'
            WHEN op <> 'UPSERT' THEN NULL
            WHEN type = 'shop.Order' THEN if(value_body.as_order IS NOT DISTINCT FROM (NULL, NULL, NULL, NULL),
                'no_fields', NULL)
            WHEN value_body.as_line IS NOT DISTINCT FROM (NULL, NULL, NULL, NULL, NULL) THEN 'no_fields'
            WHEN value_body.as_line.order_id IS NULL THEN 'no_order_id' END AS reason,
        if(op = 'UPSERT' AND reason IS NULL AND type = 'shop.Order', value_body.as_order, NULL) AS order_row,
        if(op = 'UPSERT' AND reason IS NULL AND type = 'shop.OrderLine', value_body.as_line, NULL) AS line_row
    FROM opened
    WHERE msg_key IS NOT NULL
),
legacy_decoded AS (
    SELECT topic, seq, sent_at,
        CASE WHEN (own_key OR key_root.lacks_payload OR key_payload.key_fits) IS NOT TRUE THEN 'ERROR'
            WHEN is_tombstone THEN 'TOMBSTONE'
            WHEN chosen IS NOT NULL THEN chosen.event
            WHEN value_root.lacks_payload THEN 'DELETE'
            ELSE 'ERROR' END AS op,
        CASE WHEN op = 'ERROR' THEN NULL WHEN own_key THEN key_root.as_line.id ELSE key_payload.as_line.id END AS key,
        if(op = 'UPSERT', struct_update(chosen.as_order, id := coalesce(chosen.as_order.id, 0)), NULL) AS order_row,
        if(op = 'UPSERT', struct_update(
            chosen.as_line,
            id := coalesce(chosen.as_line.id, 0),
            order_id := coalesce(chosen.as_line.order_id, 0),
            price := coalesce(chosen.as_line.price, 0),
            quantity := coalesce(chosen.as_line.quantity, 0)
        ), NULL) AS line_row
    FROM (
        SELECT *, key_root.tag = 'shop.Id' AND key_root.key_fits AS own_key,
            [
                b FOR b IN [if(value_root.tag = type, value_root, NULL), value_payload]
                IF b.event IN ('UPSERT', 'DELETE') AND if(type = 'shop.Order', b.order_converts, b.line_converts)
            ][1] AS chosen
        FROM opened
        WHERE msg_key IS NOT NULL AND topic IN ('order_topic', 'line_topic')
    )
),
received_documents AS (
    SELECT seq, key, parent, coalesce(children, []) AS children
    FROM decoded LEFT JOIN (
        SELECT topic, seq,
            first(as_order) FILTER (path = 'value.parent' AND order_converts) AS parent,
            list(as_line ORDER BY length(path), path) FILTER (path LIKE 'value.children%' AND line_converts) AS children
        FROM bodies
        GROUP BY topic, seq
    ) USING (topic, seq)
    WHERE topic = 'document_topic' AND key IS NOT NULL AND (is_tombstone OR (
        parent IS NOT NULL AND json_type(value_json, '$.children') = 'ARRAY'
        AND coalesce(len(children), 0) = json_array_length(value_json, '$.children')
    ))
)

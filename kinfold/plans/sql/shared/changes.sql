-- The valid rows of the typed feeds.
feed_orders AS (
    SELECT DISTINCT seq, changed_at, order_id AS key, coalesce(op, 'UPSERT') AS op,
        if(op <> 'UPSERT', NULL, struct_pack(id := order_id, ordernumber, orderdate, orderstatus)) AS image
    FROM order_changes
    WHERE order_id IS NOT NULL AND coalesce(op, 'UPSERT') IN ('UPSERT', 'DELETE', 'TOMBSTONE')
),
feed_lines AS (
    SELECT DISTINCT seq, changed_at, line_id AS key, coalesce(op, 'UPSERT') AS op,
        if(op <> 'UPSERT', NULL, struct_pack(id := line_id, order_id, product, price, quantity)) AS image
    FROM line_changes
    WHERE line_id IS NOT NULL
        AND (op IN ('DELETE', 'TOMBSTONE') OR (coalesce(op, 'UPSERT') = 'UPSERT' AND order_id IS NOT NULL))
),
-- Each `history` is one pair of an order log and a line log. Changes take effect in the order of (clock, seq).
order_logs AS (
    SELECT 'feeds' AS history, 0 AS clock, * FROM feed_orders
    UNION ALL SELECT 'before march', 0, * FROM feed_orders WHERE changed_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'
    UNION ALL SELECT 'source time', dense_rank() OVER (ORDER BY changed_at NULLS FIRST), * FROM feed_orders
    UNION ALL SELECT 'legacy', 0, seq, sent_at, key, op, order_row FROM legacy_decoded
        WHERE topic = 'order_topic' AND op <> 'ERROR'
    UNION ALL SELECT unnest(if(topic = 'order_topic', ['topics', 'discounted'], ['tagged'])), 0, seq, sent_at,
        key, op, order_row
        FROM decoded WHERE type = 'shop.Order' AND topic <> 'document_topic' AND reason IS NULL
),
line_logs AS (
    SELECT *,
        lag(op) OVER earlier AS previous_op,
        lag(image) OVER earlier AS previous_image,
        lag(image.order_id IGNORE NULLS) OVER earlier AS previous_order,
        lead(seq) OVER earlier AS next_seq
    FROM (
        SELECT 'feeds' AS history, 0 AS clock, * FROM feed_lines
        UNION ALL SELECT 'before march', 0, * FROM feed_lines WHERE changed_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'
        UNION ALL SELECT 'source time', dense_rank() OVER (ORDER BY changed_at NULLS FIRST), * FROM feed_lines
        UNION ALL SELECT 'legacy', 0, seq, sent_at, key, op, line_row FROM legacy_decoded
            WHERE topic = 'line_topic' AND op IN ('UPSERT', 'DELETE')
        UNION ALL SELECT if(topic = 'line_topic', 'topics', 'tagged'), 0, seq, sent_at, key, op, line_row FROM decoded
            WHERE type = 'shop.OrderLine' AND topic <> 'document_topic' AND reason IS NULL
        UNION ALL SELECT 'discounted', 0, seq, sent_at, key, op, line_row FROM decoded
            WHERE topic = 'line_topic' AND reason IS NULL AND list_contains(value_body.failed, 'discount') IS NOT TRUE
    )
    WINDOW earlier AS (PARTITION BY history, key ORDER BY clock, seq)
),
last_orders AS (
    FROM order_logs QUALIFY row_number() OVER (PARTITION BY history, key ORDER BY clock DESC, seq DESC) = 1
),
-- Each line change as the orders that it touches see it. A null image is a removal.
routed AS (
    SELECT *, max(if(step = 1, [clock, seq], NULL))
        OVER (PARTITION BY history, order_id, key ORDER BY clock, seq) AS pos
    FROM (
        SELECT *, (image IS NOT NULL)::INT
            - (lag(image) OVER (PARTITION BY history, order_id, key ORDER BY clock, seq) IS NOT NULL)::INT AS step
        FROM (
            SELECT history, clock, seq, next_seq, changed_at, key, op, image.order_id AS order_id, image
            FROM line_logs WHERE op = 'UPSERT'
            UNION ALL SELECT history, clock, seq, next_seq, changed_at, key, op, previous_order, NULL
            FROM line_logs
            WHERE previous_order IS NOT NULL AND (op <> 'UPSERT' OR (previous_order <> image.order_id
                AND history <> 'legacy'))
        )
    )
),
placed AS (
    FROM routed QUALIFY row_number() OVER (PARTITION BY history, order_id, key ORDER BY clock DESC, seq DESC) = 1
),
collections AS (
    SELECT history, order_id, max(seq) AS seq,
        coalesce(list(image ORDER BY pos) FILTER (image IS NOT NULL), []) AS children
    FROM placed
    GROUP BY history, order_id
),
-- The orders that have a document, or have a deleted one if `parent` is null.
final_documents AS (
    SELECT o.history, order_id, greatest(o.seq, c.seq) AS seq, o.seq AS order_seq, op, image AS parent, children
    FROM last_orders AS o JOIN collections AS c ON c.history = o.history AND c.order_id = o.key
),
versions AS (
    SELECT history, order_id, source, seq, changed_at, state.image AS parent,
        if(state.op = 'UPSERT', line_count::BIGINT, NULL) AS line_count
    FROM (
        SELECT * EXCLUDE (state), last_value(state IGNORE NULLS) OVER so_far AS state, sum(step)
            OVER so_far AS line_count
        FROM (
            SELECT history, key AS order_id, 'order' AS source, seq, changed_at,
                struct_pack(op, image) AS state, NULL AS step
            FROM order_logs
            UNION ALL SELECT history, order_id, 'line', seq, changed_at, NULL, step FROM routed
        )
        WINDOW so_far AS (PARTITION BY history, order_id ORDER BY seq, source DESC)
    )
    WHERE line_count IS NOT NULL AND (source = 'order' OR state.op <> 'TOMBSTONE')
),
topic_changelog AS (
    SELECT v.order_id, source, v.seq, v.changed_at, parent,
        if(parent IS NULL, NULL, coalesce(list(r.image ORDER BY r.pos) FILTER (r.image IS NOT NULL), [])) AS children
    FROM versions AS v
    LEFT JOIN routed AS r ON r.history = v.history AND r.order_id = v.order_id AND r.image IS NOT NULL
        AND v.seq - (source = 'order')::INT BETWEEN r.seq AND coalesce(r.next_seq - 1, 9223372036854775807)
    WHERE v.history = 'topics'
    GROUP BY v.order_id, source, v.seq, v.changed_at, parent
)

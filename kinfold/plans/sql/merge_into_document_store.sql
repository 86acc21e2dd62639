WITH kept AS (
    SELECT s.order_id, place, coalesce(last_image, child) AS image
    FROM (SELECT order_id, unnest(children) AS child, generate_subscripts(children, 1) AS place
        FROM stored_documents) AS s
    LEFT JOIN (
        SELECT key, list(DISTINCT image.order_id) AS named, arg_max(image, seq) AS last_image
            FROM feed_lines GROUP BY key
    ) ON key = child.id
    WHERE key IS NULL OR named IS NOT DISTINCT FROM [s.order_id]
),
merged AS (
    SELECT order_id, list(image ORDER BY place NULLS LAST, pos) AS children
    FROM (
        SELECT order_id, place, NULL AS pos, image FROM kept
        UNION ALL SELECT order_id, NULL, pos, image
        FROM placed AS p ANTI JOIN kept ON kept.order_id = p.order_id AND kept.image.id = p.key
        WHERE history = 'feeds' AND image IS NOT NULL
    )
    GROUP BY order_id
)
SELECT order_id, if(o.key IS NULL, s.parent, o.image) AS parent, coalesce(merged.children, []) AS children
FROM (SELECT order_id FROM stored_documents UNION SELECT image.order_id FROM feed_lines WHERE op = 'UPSERT')
LEFT JOIN stored_documents AS s USING (order_id)
LEFT JOIN merged USING (order_id)
LEFT JOIN last_orders AS o ON o.history = 'feeds' AND o.key = order_id
WHERE if(o.key IS NULL, s.parent, o.image) IS NOT NULL

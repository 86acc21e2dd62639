SELECT order_id, 0 AS pos, 'parent_id' AS problem
FROM stored_documents
WHERE parent IS NOT NULL AND parent.id IS DISTINCT FROM order_id
UNION ALL SELECT order_id, pos::INT, unnest(list_distinct(problems))
FROM (
    SELECT order_id, pos, [
        if(child.id IS NULL, 'no_id', NULL),
        if(child.order_id IS DISTINCT FROM order_id, 'foreign_order', NULL),
        if(count(child.id) OVER (PARTITION BY order_id, child.id ORDER BY pos) > 1, 'repeated_id', NULL),
        if(child.id IS NOT NULL AND count(DISTINCT order_id) OVER (PARTITION BY child.id) > 1, 'shared_line', NULL)
    ] AS problems
    FROM (
        SELECT order_id, unnest(children) AS child, generate_subscripts(children, 1) AS pos
        FROM stored_documents
        WHERE parent IS NOT NULL
    )
)

SELECT key AS order_id, image AS parent, coalesce(c.children, []) AS children, c.children IS NOT NULL AS had_lines
FROM last_orders AS o LEFT JOIN collections AS c ON c.history = o.history AND c.order_id = o.key
WHERE o.history = 'feeds' AND op = 'UPSERT'

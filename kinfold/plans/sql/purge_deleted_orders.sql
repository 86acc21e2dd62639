WITH purged AS (SELECT key FROM last_orders WHERE history = 'feeds' AND op <> 'UPSERT')
SELECT 'order_changes' AS feed, seq, key AS id, op FROM feed_orders ANTI JOIN purged USING (key)
UNION ALL SELECT 'line_changes', seq, key, op
FROM (SELECT *, arg_max(image.order_id, seq) OVER (PARTITION BY key) AS last_order FROM feed_lines)
ANTI JOIN purged ON purged.key = last_order

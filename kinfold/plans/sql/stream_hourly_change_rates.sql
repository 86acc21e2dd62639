SELECT feed, date_trunc('hour', changed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) FILTER (op = 'UPSERT') AS upserts,
    count(*) FILTER (op = 'DELETE') AS deletes,
    count(*) FILTER (op = 'TOMBSTONE') AS tombstones
FROM (
    SELECT 'order_changes' AS feed, changed_at, op FROM feed_orders
    UNION ALL SELECT 'line_changes', changed_at, op FROM feed_lines
)
WHERE changed_at IS NOT NULL
GROUP BY ALL

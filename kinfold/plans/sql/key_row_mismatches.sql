SELECT *, count(row_id) OVER (PARTITION BY topic, row_id) > 1 AS collides
FROM (
    SELECT 'order_topic' AS topic, key AS key_id, seq, image.id AS row_id
    FROM last_orders WHERE history = 'topics' AND op = 'UPSERT'
    UNION ALL SELECT 'line_topic', key, seq, image.id
    FROM line_logs WHERE history = 'topics' AND op = 'UPSERT' AND next_seq IS NULL
)
QUALIFY row_id IS DISTINCT FROM key_id

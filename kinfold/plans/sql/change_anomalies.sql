SELECT seq, key AS line_id,
    CASE WHEN op <> 'UPSERT' AND previous_order IS NULL THEN 'unseen_delete'
        WHEN op = 'DELETE' AND previous_op <> 'UPSERT' THEN 'repeated_delete'
        WHEN op = 'DELETE' AND claimed_order <> previous_order THEN 'wrong_order'
        WHEN op = 'UPSERT' AND previous_op <> 'UPSERT' THEN 'revived'
        WHEN changed_at < max(changed_at) OVER (PARTITION BY key ORDER BY seq) THEN 'late' END AS anomaly,
    previous_order AS known_order_id
FROM line_logs JOIN (SELECT DISTINCT seq, order_id AS claimed_order FROM line_changes) USING (seq)
WHERE history = 'feeds'
QUALIFY anomaly IS NOT NULL

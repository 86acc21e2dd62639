SELECT seq, line_id, key AS order_id,
    CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'updated' END AS change_type,
    unnest(coalesce(now, was))
FROM (
    SELECT *,
        [{'product': c.product, 'price': c.price, 'quantity': c.quantity}
            FOR c IN earlier IF c.id = line_id][-1] AS was,
        [{'product': c.product, 'price': c.price, 'quantity': c.quantity}
            FOR c IN children IF c.id = line_id][-1] AS now
    FROM (
        SELECT *, unnest(list_distinct([c.id FOR c IN list_concat(earlier, children)])) AS line_id
        FROM (SELECT *, lag(children) OVER (PARTITION BY key ORDER BY seq) AS earlier FROM received_documents)
    )
)
WHERE was IS DISTINCT FROM now

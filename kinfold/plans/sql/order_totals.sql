SELECT order_id, parent.orderstatus, len(children) AS line_count,
    coalesce(list_sum([line.quantity FOR line IN children]), 0)::BIGINT AS units,
    coalesce(list_sum([line.price * line.quantity FOR line IN children]), 0) AS amount
FROM final_documents
WHERE history = 'feeds' AND parent IS NOT NULL

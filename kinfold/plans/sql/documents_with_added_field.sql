SELECT order_id, parent,
    coalesce(list(struct_insert(image, discount := value_body.discount) ORDER BY pos) FILTER (image IS NOT NULL),
        []) AS children
FROM final_documents
JOIN placed USING (history, order_id)
JOIN decoded ON topic = 'line_topic' AND decoded.seq = placed.seq
WHERE history = 'discounted' AND parent IS NOT NULL
GROUP BY order_id, parent

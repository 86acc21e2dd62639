SELECT seq,
    CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN type = 'shop.Order' THEN 'order'
        WHEN type = 'shop.OrderLine' THEN 'line' ELSE 'rejected' END AS record_type,
    if(record_type = 'rejected', NULL, key) AS key_id,
    if(record_type = 'rejected', NULL, op) AS op,
    order_row, line_row
FROM decoded
WHERE topic = 'tagged_topic'

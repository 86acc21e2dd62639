SELECT key AS line_id, order_id, image AS latest,
    if(image IS NULL, NULL, count(image) OVER (PARTITION BY order_id ORDER BY placed.pos)) AS pos,
    count(image) OVER (PARTITION BY order_id) AS collection_size
FROM placed
WHERE history = 'topics'
QUALIFY row_number() OVER (PARTITION BY key ORDER BY placed.pos DESC) = 1

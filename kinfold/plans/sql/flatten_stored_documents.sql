SELECT order_id, pos::INT AS pos, parent.ordernumber, parent.orderdate, parent.orderstatus, children[pos].id AS line_id,
    children[pos].product AS product, children[pos].price AS price, children[pos].quantity AS quantity
FROM (SELECT *, unnest(if(len(children) > 0, generate_series(1, len(children)), [0])) AS pos FROM stored_documents)
WHERE parent IS NOT NULL

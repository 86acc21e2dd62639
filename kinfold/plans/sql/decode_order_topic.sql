SELECT seq, key AS order_id, op, order_row.* FROM decoded WHERE topic = 'order_topic' AND reason IS NULL

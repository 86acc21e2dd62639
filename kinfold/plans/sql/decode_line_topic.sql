SELECT seq, key AS line_id, op, line_row.* FROM decoded WHERE topic = 'line_topic' AND reason IS NULL

SELECT seq, key AS line_id, op, line_row.* FROM legacy_decoded WHERE topic = 'line_topic'

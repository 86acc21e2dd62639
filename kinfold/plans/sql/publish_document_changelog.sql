SELECT order_id, source, seq, parent, children FROM topic_changelog

SELECT order_id, date_trunc('second', changed_at) AS commit_time, seq,
    count(*) OVER (PARTITION BY order_id, commit_time) AS versions, parent, children
FROM topic_changelog
QUALIFY row_number() OVER (PARTITION BY order_id, commit_time ORDER BY seq DESC, source) = 1

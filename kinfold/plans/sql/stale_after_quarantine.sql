SELECT topic, key AS key_id, last_valid_seq, count(*) FILTER ((seq > last_valid_seq) IS NOT FALSE) AS missed,
    if(topic = 'order_topic', key, arg_max(line_row.order_id, seq)) AS order_id
FROM (
    SELECT *, max(seq) FILTER (reason IS NULL) OVER (PARTITION BY topic, key) AS last_valid_seq
    FROM decoded
    WHERE topic IN ('order_topic', 'line_topic') AND key IS NOT NULL
)
GROUP BY topic, key, last_valid_seq
HAVING missed > 0

SELECT topic, (m.sent_at AT TIME ZONE 'UTC')::DATE AS sent_date,
    CASE WHEN m.msg_key IS NULL THEN 'keyless' WHEN reason IS NOT NULL THEN 'malformed' ELSE op END AS outcome,
    count(*) AS messages, coalesce(sum(strlen(m.msg_value)), 0)::BIGINT AS value_bytes
FROM messages AS m LEFT JOIN decoded USING (topic, seq)
WHERE topic IN ('order_topic', 'line_topic')
GROUP BY ALL

SELECT order_id, (row_number() OVER (ORDER BY lines_sent DESC, order_id))::INT AS place, versions,
    lines_sent, peak_lines
FROM (
    SELECT order_id, count(*) AS versions, coalesce(sum(line_count), 0)::BIGINT AS lines_sent,
        coalesce(max(line_count), 0) AS peak_lines
    FROM versions
    WHERE history = 'feeds'
    GROUP BY order_id
)
QUALIFY place <= 100

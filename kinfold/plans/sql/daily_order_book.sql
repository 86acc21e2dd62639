WITH days AS (
    SELECT DISTINCT (changed_at AT TIME ZONE 'UTC')::DATE AS book_date
    FROM (SELECT changed_at FROM feed_orders UNION ALL SELECT changed_at FROM feed_lines)
),
known_orders AS (
    SELECT book_date, key AS order_id, arg_max_null(image, seq) AS parent
    FROM days JOIN feed_orders ON (changed_at AT TIME ZONE 'UTC')::DATE <= book_date
    GROUP BY book_date, key
),
known_lines AS (
    SELECT book_date, image.order_id, image.quantity, seq = max(seq) OVER (PARTITION BY book_date, key) AS is_last
    FROM days JOIN feed_lines ON (changed_at AT TIME ZONE 'UTC')::DATE <= book_date
)
SELECT book_date, parent.orderstatus, count(DISTINCT order_id) AS document_count, count(*)
    FILTER (is_last) AS line_count,
    coalesce(sum(quantity) FILTER (is_last), 0)::BIGINT AS units
FROM known_orders JOIN known_lines USING (book_date, order_id)
WHERE parent IS NOT NULL
GROUP BY book_date, parent.orderstatus

SELECT order_id, page::INT AS page, page_count, parent, children[page * 100 - 99 : page * 100] AS children
FROM (
    SELECT *, greatest(1, ceil(len(children) / 100))::INT AS page_count, unnest(generate_series(1, page_count)) AS page
    FROM final_documents
    WHERE history = 'feeds' AND parent IS NOT NULL
)

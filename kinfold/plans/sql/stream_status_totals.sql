SELECT parent.orderstatus, count(*) AS document_count, sum(len(children))::BIGINT AS line_count,
    coalesce(sum(list_sum([line.quantity FOR line IN children])), 0)::BIGINT AS units
FROM final_documents
WHERE history = 'feeds' AND parent IS NOT NULL
GROUP BY ALL

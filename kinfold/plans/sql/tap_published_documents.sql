SELECT count(*) AS records,
    count(*) FILTER (parent IS NULL) AS deleted_documents,
    count(parent) FILTER (len(children) = 0) AS empty_documents,
    coalesce(sum(len(children)) FILTER (parent IS NOT NULL), 0)::BIGINT AS line_count
FROM final_documents
WHERE history = 'feeds'

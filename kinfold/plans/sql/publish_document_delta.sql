SELECT order_id, seq, parent, if(parent IS NULL, NULL, children) AS children
FROM final_documents
WHERE history = 'feeds' AND 2 * seq::HUGEINT > (
    SELECT min(seq)::HUGEINT + max(seq) FROM (SELECT seq FROM order_changes UNION ALL SELECT seq FROM line_changes)
)

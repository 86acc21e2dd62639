SELECT key AS order_id, seq, parent, children
FROM received_documents
QUALIFY seq = max(seq) OVER (PARTITION BY key) AND parent IS NOT NULL

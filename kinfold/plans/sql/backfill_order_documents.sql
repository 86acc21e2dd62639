SELECT order_id, seq, parent, children FROM final_documents WHERE history = 'topics' AND parent IS NOT NULL

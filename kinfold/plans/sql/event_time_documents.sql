SELECT order_id, parent, children FROM final_documents WHERE history = 'source time' AND parent IS NOT NULL

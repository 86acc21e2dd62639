SELECT order_id, parent, children FROM final_documents WHERE history = 'feeds' AND parent IS NOT NULL

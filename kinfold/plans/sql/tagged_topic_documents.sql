SELECT order_id, parent, children FROM final_documents WHERE history = 'tagged' AND parent IS NOT NULL

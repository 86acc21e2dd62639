SELECT order_id, parent, children FROM final_documents WHERE history = 'legacy' AND parent IS NOT NULL

SELECT order_id, parent, children FROM final_documents WHERE history = 'before march' AND parent IS NOT NULL

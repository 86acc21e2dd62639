SELECT order_id, children FROM collections WHERE history = 'feeds'

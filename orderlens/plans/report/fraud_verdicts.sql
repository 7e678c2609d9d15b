SELECT id_pedido, status, fraude, score FROM payments

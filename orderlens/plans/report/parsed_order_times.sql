SELECT id_pedido, data_criacao, data_pedido FROM order_lines

SELECT id_pedido, produto, uf, data_pedido FROM order_lines WHERE year(data_pedido) = 2025

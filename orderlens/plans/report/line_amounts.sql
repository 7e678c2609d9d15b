SELECT id_pedido, valor_unitario, quantidade, valor_item::DECIMAL(20, 2) AS valor_item
FROM order_lines

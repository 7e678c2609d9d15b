SELECT 'pedidos' AS table_name, 'data_criacao' AS time_column, id_pedido, data_pedido
FROM order_lines
UNION ALL
SELECT 'pedidos_legado', 'data_pedido', id_pedido, data_pedido FROM pedidos_legado

SELECT 'pedidos' AS table_name, id_pedido, data_pedido FROM usable_lines
UNION ALL
SELECT 'pagamentos', id_pedido, NULL FROM pagamentos WHERE id_pedido IS NOT NULL

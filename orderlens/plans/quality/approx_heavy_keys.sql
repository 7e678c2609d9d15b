SELECT column_name, key_value, count(*) AS row_count
FROM (SELECT id_cliente::VARCHAR AS id_cliente, produto, id_pedido FROM pedidos)
UNPIVOT (key_value FOR column_name IN (id_cliente, produto, id_pedido))
GROUP BY ALL
HAVING count(*) * 100 >= (SELECT count(*) FROM pedidos)

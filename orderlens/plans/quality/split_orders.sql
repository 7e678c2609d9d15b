SELECT id_pedido, count(DISTINCT (uf, data_pedido)) AS piece_count,
       count(DISTINCT [uf]) AS state_count, count(DISTINCT data_pedido) AS time_count,
       min(data_pedido) AS first_time, max(data_pedido) AS last_time, sum(valor_item) AS order_value
FROM usable_lines
GROUP BY id_pedido
HAVING piece_count >= 2

SELECT id_cliente, count(DISTINCT id_pedido) AS order_count, sum(valor_item) AS order_value,
       min(data_pedido) AS first_time, max(data_pedido) AS last_time,
       count(DISTINCT id_pedido) FILTER (id_pedido IN (SELECT id_pedido FROM approvals))
           AS paid_orders,
       count(DISTINCT id_pedido) FILTER (id_pedido IN (SELECT id_pedido FROM declines))
           AS declined_orders,
       count(DISTINCT id_pedido) FILTER (id_pedido IN (SELECT id_pedido FROM payments WHERE fraude))
           AS fraud_orders
FROM usable_lines
WHERE id_cliente IS NOT NULL
GROUP BY id_cliente

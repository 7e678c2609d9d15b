WITH declined AS (
    SELECT id_cliente, id_pedido, min(processed_at) AS declined_at
    FROM customer_orders JOIN declines USING (id_pedido)
    WHERE processed_at IS NOT NULL
    GROUP BY ALL
)
SELECT declined.*,
       arg_min(later.id_pedido, (later.order_time, later.id_pedido)) AS next_order,
       min(later.order_time) AS next_time
FROM declined
LEFT JOIN customer_orders later ON later.id_cliente = declined.id_cliente
                               AND later.id_pedido <> declined.id_pedido
                               AND later.order_time > declined_at
GROUP BY ALL

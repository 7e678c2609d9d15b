SELECT id_cliente, id_pedido, order_time,
       count(*) OVER (history RANGE INTERVAL 3599 SECONDS PRECEDING) AS orders_1h,
       count(*) OVER (history RANGE INTERVAL 86399 SECONDS PRECEDING) AS orders_24h,
       count(*) OVER (history RANGE INTERVAL 2591999 SECONDS PRECEDING) AS orders_30d,
       sum(coalesce(order_value, 0)) OVER (history RANGE INTERVAL 86399 SECONDS PRECEDING)
           AS value_24h
FROM customer_orders
WINDOW history AS (PARTITION BY id_cliente ORDER BY order_time)

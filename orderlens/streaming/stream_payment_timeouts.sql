SELECT placed.id_pedido, order_time, count(*) FILTER (NOT status AND NOT fraude) AS decline_count
FROM (SELECT id_pedido, min(data_pedido) AS order_time FROM usable_lines GROUP BY ALL) placed
LEFT JOIN payments ON payments.id_pedido = placed.id_pedido
                  AND processed_at <= order_time + INTERVAL 72 HOURS
GROUP BY ALL
HAVING count(*) FILTER (status) = 0

WITH cases AS (
    SELECT id_pedido, sum(valor_item) AS order_value,
           (SELECT min(processed_at) FROM declines WHERE id_pedido = l.id_pedido) AS declined_at
    FROM usable_lines AS l
    WHERE year(data_pedido) = 2025
    GROUP BY id_pedido
), spells AS (
    SELECT order_value, declined_at::DATE AS opened,
           (SELECT min(processed_at)::DATE FROM approvals
            WHERE id_pedido = cases.id_pedido AND processed_at >= declined_at) AS closed
    FROM cases
), dates AS (
    SELECT opened AS backlog_date FROM spells UNION SELECT closed FROM spells
)
SELECT backlog_date, count(*) FILTER (opened = backlog_date) AS declined_orders,
       count(*) FILTER (closed = backlog_date) AS recovered_orders,
       count(*) FILTER (closed IS NULL OR closed > backlog_date) AS open_orders,
       coalesce(sum(order_value) FILTER (closed IS NULL OR closed > backlog_date), 0) AS open_value
FROM dates JOIN spells ON opened <= backlog_date
GROUP BY backlog_date

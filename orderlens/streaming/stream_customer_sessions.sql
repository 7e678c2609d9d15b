WITH gaps AS (
    SELECT *, data_pedido > lag(data_pedido) OVER (PARTITION BY id_cliente ORDER BY data_pedido)
                            + INTERVAL 30 MINUTES AS opens
    FROM usable_lines
    WHERE id_cliente IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id_cliente ORDER BY data_pedido) AS visit
    FROM gaps
)
SELECT id_cliente, min(data_pedido) AS session_start, max(data_pedido) AS session_end,
       count(*) AS line_count, sum(valor_item) AS session_value
FROM numbered
GROUP BY id_cliente, visit

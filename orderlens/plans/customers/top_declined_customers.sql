WITH losses AS (
    SELECT uf, id_cliente, count(DISTINCT id_pedido) AS lost_orders, sum(valor_item) AS lost_value
    FROM usable_lines SEMI JOIN declines USING (id_pedido) ANTI JOIN approvals USING (id_pedido)
    WHERE id_cliente IS NOT NULL AND year(data_pedido) = 2025
    GROUP BY ALL
)
SELECT uf, (row_number() OVER by_loss)::INTEGER AS customer_rank, id_cliente, lost_orders,
       lost_value
FROM losses
WINDOW by_loss AS (PARTITION BY uf ORDER BY lost_value DESC NULLS LAST, id_cliente)
QUALIFY customer_rank <= 10

WITH products AS (
    SELECT produto, count(DISTINCT id_pedido) AS order_count,
           count(DISTINCT id_pedido) FILTER (declined) AS declined_orders,
           declined_orders / order_count AS declined_share,
           coalesce(sum(valor_item) FILTER (declined), 0) AS declined_value
    FROM (SELECT *, id_pedido IN (SELECT id_pedido FROM declines) AS declined FROM usable_lines)
    WHERE year(data_pedido) = 2025
    GROUP BY produto
)
SELECT *, rank() OVER (ORDER BY declined_value DESC) AS value_rank FROM products

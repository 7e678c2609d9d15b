WITH all_lines AS (
    SELECT 'pedidos' AS table_name, id_pedido, id_cliente, data_pedido, valor_item FROM order_lines
    UNION ALL
    SELECT 'pedidos_legado', id_pedido, id_cliente, data_pedido,
           valor_unitario::DECIMAL(38, 2) * quantidade
    FROM pedidos_legado
), judged_lines AS (
    SELECT *, (id_cliente IS NOT NULL
               AND max(data_pedido) OVER (PARTITION BY id_cliente) < '2025-01-01') IS TRUE AS erased
    FROM all_lines
), judged AS (
    SELECT table_name, data_pedido AS row_time, valor_item AS amount, erased FROM judged_lines
    UNION ALL
    SELECT 'pagamentos', processed_at, valor_pagamento, erased IS TRUE
    FROM payments
    LEFT JOIN (SELECT id_pedido, bool_and(erased) AS erased FROM judged_lines GROUP BY 1)
    USING (id_pedido)
)
SELECT table_name, date_trunc('month', row_time)::DATE AS row_month,
       count(*) FILTER (NOT erased) AS kept_rows, count(*) FILTER (erased) AS erased_rows,
       coalesce(sum(amount) FILTER (NOT erased), 0)::DECIMAL(38, 2) AS kept_value
FROM judged
GROUP BY ALL

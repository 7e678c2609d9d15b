-- CSV cannot tell empty text from null.
WITH file_totals AS (
    SELECT id_pedido, upper(trim(nullif(uf, ''), ' ')) AS uf, data_pedido,
           sum(valor_unitario::DECIMAL(38, 2) * quantidade)::DECIMAL(20, 2) AS valor_total_pedido
    FROM pedidos
    JOIN (SELECT DISTINCT data_criacao, data_pedido FROM order_lines) USING (data_criacao)
    WHERE id_pedido <> '' AND year(data_pedido) = 2025
    GROUP BY ALL
)
SELECT id_pedido, uf, forma_pagamento, valor_total_pedido, data_pedido
FROM file_totals JOIN declines USING (id_pedido)

SELECT date_trunc('month', data_pedido)::DATE AS order_month,
       id_pedido, uf, forma_pagamento, valor_total_pedido, data_pedido
FROM totals JOIN declines USING (id_pedido)
WHERE year(data_pedido) = 2025 AND (month(data_pedido) >= 9 OR processed_at < DATE '2025-10-01')

SELECT id_pedido, uf, forma_pagamento, valor_total_pedido, data_pedido
FROM legacy_totals JOIN declines USING (id_pedido)
WHERE year(data_pedido) = 2025
ORDER BY uf NULLS FIRST, forma_pagamento NULLS FIRST, data_pedido, id_pedido

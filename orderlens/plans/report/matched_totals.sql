SELECT id_pedido, uf, forma_pagamento, valor_total_pedido, data_pedido
FROM totals JOIN declines USING (id_pedido)

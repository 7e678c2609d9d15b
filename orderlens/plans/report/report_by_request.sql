SELECT id_solicitacao, id_pedido, uf, forma_pagamento, valor_total_pedido, data_pedido
FROM totals
JOIN payments USING (id_pedido)
JOIN solicitacoes USING (status, fraude)
WHERE data_pedido >= inicio AND data_pedido < fim

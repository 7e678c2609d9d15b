SELECT * FROM report
ORDER BY uf NULLS FIRST, forma_pagamento NULLS FIRST, data_pedido, id_pedido

SELECT (row_number() OVER sorted)::INTEGER AS row_position, *
FROM report
WINDOW sorted AS (ORDER BY uf NULLS FIRST, forma_pagamento NULLS FIRST, data_pedido, id_pedido)
QUALIFY row_position <= 100

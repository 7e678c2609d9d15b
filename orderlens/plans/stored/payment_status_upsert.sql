SELECT id_pedido, processed_at AS last_time, status, fraude, forma_pagamento,
       bool_or(status IS TRUE) OVER (PARTITION BY id_pedido) AS ever_approved
FROM payments
WHERE id_pedido IS NOT NULL AND processed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_pedido
                           ORDER BY processed_at DESC, status DESC NULLS LAST,
                                    fraude DESC NULLS LAST, forma_pagamento NULLS LAST) = 1

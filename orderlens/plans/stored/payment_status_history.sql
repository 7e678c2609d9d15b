WITH deciding AS (
    SELECT DISTINCT ON (id_pedido, processed_at) *
    FROM payments
    WHERE id_pedido IS NOT NULL AND processed_at IS NOT NULL
    ORDER BY id_pedido, processed_at, status DESC NULLS LAST, fraude DESC NULLS LAST,
             forma_pagamento NULLS LAST
)
SELECT id_pedido, status, fraude, forma_pagamento, processed_at AS valid_from,
       lead(processed_at) OVER (PARTITION BY id_pedido ORDER BY processed_at) AS valid_to
FROM deciding

WITH line_lists AS (
    SELECT id_pedido, sum(valor_item) AS order_value,
           list(struct_pack(produto, valor_unitario, quantidade)
                ORDER BY produto NULLS FIRST, valor_unitario NULLS FIRST, quantidade NULLS FIRST)
               AS order_lines
    FROM order_lines
    WHERE id_pedido IS NOT NULL
    GROUP BY id_pedido
), payment_lists AS (
    SELECT id_pedido,
           list(struct_pack(data_processamento, forma_pagamento, valor_pagamento, status, fraude)
                ORDER BY data_processamento NULLS FIRST, forma_pagamento NULLS FIRST,
                         valor_pagamento NULLS FIRST, status NULLS FIRST, fraude NULLS FIRST)
               AS records
    FROM (SELECT *, avaliacao_fraude.fraude AS fraude FROM pagamentos)
    GROUP BY id_pedido
)
SELECT line_lists.*, coalesce(records, []) AS payments
FROM line_lists LEFT JOIN payment_lists USING (id_pedido)

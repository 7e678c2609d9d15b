WITH declined AS (
    SELECT id_pedido, order_value, declined_at
    FROM (SELECT id_pedido, sum(valor_item) AS order_value
          FROM usable_lines WHERE year(data_pedido) = 2025 GROUP BY ALL)
    JOIN (SELECT id_pedido, min(processed_at) AS declined_at FROM declines GROUP BY ALL)
    USING (id_pedido)
)
SELECT declined.*, processed_at AS recovered_at, forma_pagamento,
       date_diff('second', declined_at, processed_at) AS wait_seconds
FROM declined
LEFT JOIN approvals ON approvals.id_pedido = declined.id_pedido AND processed_at >= declined_at
QUALIFY row_number() OVER (PARTITION BY declined.id_pedido
                           ORDER BY processed_at, forma_pagamento NULLS LAST) = 1
